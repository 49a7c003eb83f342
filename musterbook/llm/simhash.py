"""Detect near-duplicate documents using SimHash and deletion-variant signatures.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, some
segment differs in at most one bit. A *signature* is a segment with one bit masked out, so such
fingerprints share a signature. This uses half as many segments as plain pigeonhole partitioning,
each twice as long, which makes random collisions rare. Fingerprints are joined on signature and
the candidate pairs are verified.

Exact duplicates add no comparisons, since only distinct fingerprints are joined. Oversized buckets
are split further without losing matches, and each bucket emits a spanning forest, not all pairs.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    sort_array,
    struct,
)

from musterbook.llm.corpus import document_key, unique_column_name, store, text_or_empty
from musterbook.operators.components import connected_components
from musterbook.operators.joins import lookup_join
from musterbook.workspace import detach_from_scope, release, scratch_scope

_SEED = 42
_HASH_BATCH_SIZE = 1 << 15


def near_duplicate_groups(
    documents: DataFrame, shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each input row.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``.
    ``component_id`` is the minimum id in the connected component, and is null only if all its ids
    are null. Null texts and texts with no words have fingerprint 0 and are matched as usual. See
    ``corpus`` for other edge cases.
    """
    return _cluster_documents(documents, shingle, max_distance).select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group, preserving all columns.

    The row with the lowest id (nulls last) is kept, with ties broken by the lowest text hash.
    Any remaining ties are broken arbitrarily.
    """
    join_key = unique_column_name(documents, "key")
    canonical_df = _cluster_documents(documents, shingle, max_distance).filter(
        "key = first"
    )
    canonical_df = canonical_df.select(col("key").alias(join_key)).distinct()
    # Deduplicate first: duplicates are dropped map-side, and the join needs no extra shuffle.
    deduplicated_df = documents.withColumn(join_key, document_key()).dropDuplicates(
        [join_key]
    )
    return deduplicated_df.join(canonical_df.hint("shuffle_hash"), join_key).drop(
        join_key
    )


def compute_simhash(text: bytes, shingle: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the XXH64 shingle hashes.

    Each shingle is ``shingle`` consecutive words (or all words, if there are fewer), ASCII
    lower-cased and joined by single spaces. Repeated shingles count once per occurrence.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle, len(words)))), strict=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


@scratch_scope()
def fingerprint_links(
    fingerprints: DataFrame, max_distance: int, crowd: int = 512
) -> DataFrame:
    """Return verified edges ``(a, b)`` connecting all distinct fingerprints within ``max_distance``.

    ``crowd`` is the maximum bucket size for pairwise comparison. A larger bucket's varying bits are
    split round-robin into ``max_distance + 1`` parts. Any matching pair agrees on at least one
    whole part, so it shares a smaller bucket with a longer signature.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("the distance must lie between 0 and 31 bits")
    # Only buckets above this size are guaranteed to have a varying bit for every part.
    crowd = max(crowd, 1 << max_distance)

    def build_spanning_forests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for src, dst in _find_spanning_edges(batch["members"], max_distance):
                yield pa.record_batch({"a": src, "b": dst})

    @arrow_udf("array<bigint>")
    def refine_masks(varying_bits: pa.Array) -> pa.Array:
        masks = [
            _split_masks(bits, max_distance + 1) for bits in varying_bits.to_pylist()
        ]
        return pa.array(masks, pa.list_(pa.int64()))

    masks = array(*(lit(mask).cast("bigint") for mask in _variant_masks(max_distance)))
    variants_df = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    edge_dfs = []
    while True:
        signatures_df = variants_df.withColumn("signature", expr("fingerprint & mask"))
        shared_signatures_df = store(
            signatures_df.groupBy("mask", "signature")
            .agg(count("*").alias("size"))
            .filter("size > 1")
        )
        # Shared signatures grow with the corpus. A shuffle hash join avoids sorting the larger side.
        candidates_df = store(
            signatures_df.join(
                shared_signatures_df.hint("shuffle_hash"), ["mask", "signature"]
            )
        )
        buckets_df = (
            candidates_df.filter(col("size") <= crowd)
            .groupBy("mask", "signature")
            .agg(sort_array(collect_list("fingerprint")).alias("members"))
        )
        edge_dfs.append(
            buckets_df.select("members").mapInArrow(
                build_spanning_forests, "a bigint, b bigint"
            )
        )
        oversized_df = candidates_df.filter(col("size") > crowd)
        release(shared_signatures_df, variants_df)
        if oversized_df.isEmpty():
            return detach_from_scope(
                store(reduce(DataFrame.unionByName, edge_dfs).distinct())
            )
        varying_bits = expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias(
            "varying"
        )
        splits_df = oversized_df.groupBy("mask", "signature").agg(varying_bits)
        splits_df = store(splits_df.withColumn("masks", refine_masks("varying")))
        variants_df = store(
            lookup_join(oversized_df, splits_df, "mask", "signature")
            .select("fingerprint", explode("masks").alias("mask"))
            .distinct()
        )


def _cluster_documents(
    documents: DataFrame, shingle: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and its group's canonical key (``first``)."""
    if shingle < 1:
        raise ValueError("a shingle has at least one word")

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(text.as_py(), shingle) for text in texts], pa.int64()
        )

    fingerprint_col = compute_fingerprints(text_or_empty().cast("binary")).alias(
        "fingerprint"
    )
    fingerprints_df = store(
        documents.select(document_key().alias("key"), fingerprint_col)
    )
    sort_key = struct(col("key.doc_id").isNull().alias("last"), "key")
    nodes_df = store(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("rank"))
    )
    roots_df = connected_components(fingerprint_links(nodes_df, max_distance))
    components_df = lookup_join(
        nodes_df, roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    components_df = components_df.withColumn("root", coalesce("root", "fingerprint"))
    canonical_df = components_df.groupBy("root").agg(
        F.min("rank")["key"].alias("first")
    )
    return lookup_join(
        fingerprints_df,
        lookup_join(components_df, canonical_df, "root").drop("root", "rank"),
        "fingerprint",
    )


def _build_bitmask(bit_positions: list[int]) -> int:
    return sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bit_positions)


def _variant_masks(max_distance: int) -> list[int]:
    """Return one mask per bit, selecting all other bits in that bit's segment."""
    segments = [
        part.tolist() for part in np.array_split(np.arange(64), max_distance // 2 + 1)
    ]
    return [
        _build_bitmask(segment) & ~_build_bitmask([wildcard])
        for segment in segments
        for wildcard in segment
    ]


def _split_masks(varying_bits: int, num_parts: int) -> list[int]:
    bit_positions = [bit for bit in range(64) if varying_bits >> bit & 1]
    return [
        ~varying_bits | _build_bitmask(bit_positions[part::num_parts])
        for part in range(num_parts)
    ]


def _find_spanning_edges(
    buckets: pa.Array, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield edges from each bucket member to the first member of its connected component.

    Buckets of equal size are compared together, in batches of about one million pairs.
    """
    sizes = buckets.value_lengths().to_numpy()
    for size in np.unique(sizes).tolist():
        same_size_buckets = (
            buckets.filter(sizes == size).flatten().to_numpy().reshape(-1, size)
        )
        for members in np.array_split(
            same_size_buckets, 1 + (same_size_buckets.size * size >> 20)
        ):
            bits = members.view(np.uint64)
            adjacency = (
                np.bitwise_count(bits[:, :, None] ^ bits[:, None, :]) <= max_distance
            )
            labels = adjacency.argmax(axis=2)
            prev_labels = None
            while not np.array_equal(labels, prev_labels):
                prev_labels = labels
                labels = np.where(adjacency, labels[:, None, :], size).min(axis=2)
                labels = np.take_along_axis(labels, labels, axis=1)
            roots = np.take_along_axis(members, labels, axis=1)
            yield members[members != roots], roots[members != roots]
