import random

import numpy as np
import pytest
import xxhash

from musterbook.llm.simhash import (
    drop_near_duplicates,
    fingerprint_links,
    near_duplicate_groups,
)
from musterbook.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sorted_tuples,
    lower_ascii,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.plans import find_plan_operators


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def reference_components(fingerprints, max_distance):
    return connected_components(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if hamming_distance(a, b) <= max_distance
        ),
    )


def make_corpus():
    text = random_text("original", 2000)
    near_duplicates = [(n, f"{text} {random_text(n, 3 * n)}", "a") for n in range(20)]
    return [
        *near_duplicates,
        (30, "Two Words", "a"),
        (31, " two\nwords ", "a"),
        *EDGE_CASE_ROWS,
    ]


def test_groups_match_all_pairs_reference_on_edge_cases(spark):
    rows = [(doc_id, reference_fingerprint(text)) for doc_id, text, _ in make_corpus()]
    components = reference_components({fingerprint for _, fingerprint in rows}, 3)
    assert max(map(len, components.values())) > 2

    def get_min_doc_id(fingerprint):
        ids = (
            doc_id
            for doc_id, other in rows
            if other in components[fingerprint] and doc_id is not None
        )
        return min(ids, default=None)

    actual = near_duplicate_groups(
        with_conflicting_columns(documents(spark, make_corpus()))
    ).collect()
    assert sorted_tuples(actual) == sorted_tuples(
        (doc_id, fingerprint, get_min_doc_id(fingerprint))
        for doc_id, fingerprint in rows
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    docs_df = materialize(with_conflicting_columns(documents(spark, make_corpus())))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    # Text is shuffled as partial aggregates and must not be shuffled again for the join.
    assert not any(
        " text#" in shuffle for shuffle in find_plan_operators(deduped_df, "Exchange")
    )
    components = reference_components(
        {reference_fingerprint(text) for _, text, _ in make_corpus()}, 3
    )
    rows = deduped_df.collect()
    assert len(rows) == len(
        {components[reference_fingerprint(row.text)] for row in rows}
    )
    assert len(rows) == len(set(components.values()))
    assert {row.doc_id for row in rows} >= {0, 30, 100, 105, 106, None, -(2**63)}


@pytest.mark.parametrize(("most", "crowd"), [(3, 512), (3, 40), (1, 512), (4, 512)])
def test_links_preserve_components_across_bit_positions_and_bucket_sizes(
    spark, most, crowd
):
    rng, fingerprints = random.Random(most), set()
    for centre, size in [(rng.getrandbits(64), size) for size in [500, *[3] * 100]]:
        bit_flips = (rng.sample(range(64), rng.randint(1, 5)) for _ in range(size))
        fingerprints |= {
            to_signed_int64(centre ^ sum(1 << bit for bit in bits))
            for bits in bit_flips
        }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = fingerprint_links(fingerprints_df, most, crowd).collect()
    assert connected_components(fingerprints, edges) == reference_components(
        fingerprints, most
    )
