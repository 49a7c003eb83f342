"""Bin-pack document chunks into training sequences, certifying optimality where possible.

Chunks are hashed into partitions of a fixed target size, each packed by best-fit decreasing. A
partition is certified optimal if its sequence count meets a lower bound from dual-feasible
functions. Underfilled sequences from the other partitions are reshuffled and repacked.
"""

from collections import defaultdict
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from musterbook.llm.corpus import shuffle_join_results, unique_column_name, store

_PLACEMENT_SCHEMA = """key bigint, length bigint, sequence_id bigint, offset bigint, certified boolean,
    saved bigint"""
_ROUNDING_STEPS = range(1, 21)


def pack_pieces(
    chunks: DataFrame,
    capacity: int,
    partition_pieces: int = 50_000,
    min_gain: float = 1e-5,
) -> DataFrame:
    """Assign each row of ``chunks`` to a sequence of at most ``capacity`` tokens.

    Only the ``length`` column is read; a null or a value outside 1 to ``capacity`` raises
    ``ValueError``. Every row, including duplicates, gets its own placement. Adds or replaces
    ``sequence_id`` (arbitrary IDs), ``offset`` (contiguous from 0) and ``certified`` (the sequence
    is full, or its partition meets the lower bound). Chunks of equal length are placed in input
    order. An empty input returns an empty result.

    Repacking stops when every sequence is certified, or when a round eliminates no more than the
    fraction ``min_gain`` of its input sequences. A round never increases the sequence count.
    """
    row_id_col = unique_column_name(chunks, "row")
    chunks = chunks.drop("sequence_id", "offset", "certified")
    chunks = store(chunks.withColumn(row_id_col, monotonically_increasing_id()))
    length = col("length").cast("bigint")
    num_invalid, num_pending = chunks.select(
        F.count("*") - count_if(length.between(1, capacity)),
        count_if(length < capacity),
    ).first()
    if num_invalid:
        raise ValueError(
            f"{num_invalid} pieces have no length between 1 and {capacity}"
        )

    def repack(partition: pa.Table) -> pa.Table:
        return _repack_partition(partition, capacity)

    # Start with one sequence per chunk. A sequence's ID is the row ID of its first chunk.
    initial_placement = {
        "sequence_id": col(row_id_col),
        "offset": lit(0).cast("bigint"),
        "certified": lit(True),
    }
    short_chunks = chunks.filter(length < capacity)
    pending = short_chunks.withColumns(initial_placement)
    pending = pending.select(
        col(row_id_col).alias("key"), length, "sequence_id", "offset"
    )
    num_sequences, certified_dfs = num_pending, []
    for round_index in count():
        num_partitions = max(1, -(-num_pending // partition_pieces))
        partition_id = pmod(
            xxhash64("sequence_id", lit(round_index)), lit(num_partitions)
        )
        grouped = pending.withColumn("partition", partition_id).groupBy("partition")
        repacked = store(grouped.applyInArrow(repack, _PLACEMENT_SCHEMA))
        num_input_sequences = num_sequences
        num_saved, num_pending, num_sequences = repacked.selectExpr(
            "sum(saved)",
            "count_if(NOT certified)",
            "count_if(NOT certified AND offset = 0)",
        ).first()
        if not num_pending or num_saved <= min_gain * num_input_sequences:
            break
        certified_dfs.append(repacked.filter("certified"))
        pending = repacked.filter("NOT certified")

    placements = reduce(DataFrame.unionByName, certified_dfs, repacked).drop(
        "length", "saved"
    )
    full_chunks = chunks.filter(length == capacity).withColumns(initial_placement)
    return (
        shuffle_join_results(short_chunks, placements, col(row_id_col))
        .unionByName(full_chunks)
        .drop(row_id_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Group packed ``tokenize_into_chunks`` output into one row per sequence, with ``ids`` and ``pieces``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_chunks.alias("members"))
        .select(
            "sequence_id",
            "length",
            aggregate("members.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            transform("members", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
        )
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's bin ID (the index of the first chunk in its sequence) and offset.

    Chunks are placed longest first, each in the bin with the least free space that still fits it.
    """
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask = (
        0  # Bit r is set while some bin has exactly r tokens of free space.
    )
    order = np.argsort(-lengths, kind="stable")
    for chunk_index, length in zip(
        order.tolist(), lengths[order].tolist(), strict=True
    ):
        bin_id, free_space = chunk_index, capacity
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bin_ids[chunk_index], offsets[chunk_index] = bin_id, capacity - free_space
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bin_ids, offsets


def sequence_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of sequences needed to pack ``lengths``.

    A dual-feasible function maps lengths so that any feasible packing stays feasible, so the mapped
    total gives a lower bound. This tries the identity and the rounding functions of Fekete and
    Schepers, "New classes of fast lower bounds for bin packing problems" (2001). Each is combined
    with every threshold ``t``: chunks shorter than ``t`` are dropped, and chunks longer than
    ``capacity - t`` count as a full sequence.
    """
    length_counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    large_counts = len(lengths) - np.cumsum(length_counts)[capacity - thresholds]
    size_mappings = [sizes]
    for steps in _ROUNDING_STEPS:
        quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
        size_mappings.append(
            np.where(remainder == 0, sizes * steps, quotient * capacity)
        )
    bound = 0
    for mapped_sizes in size_mappings:
        prefix_sums = np.append(0, np.cumsum(length_counts * mapped_sizes))
        medium_totals = prefix_sums[capacity - thresholds + 1] - prefix_sums[thresholds]
        bound = max(
            bound,
            int((large_counts - (-medium_totals // mapped_sizes[capacity])).max()),
        )
    return bound


def _repack_partition(partition: pa.Table, capacity: int) -> pa.Table:
    """Repack whole sequences if that reduces their count. The first row's ``saved`` holds the reduction."""
    partition = partition.sort_by("key")
    keys, lengths, sequence_ids, offsets = (
        partition[name].to_numpy()
        for name in ("key", "length", "sequence_id", "offset")
    )
    bin_ids, new_offsets = best_fit_decreasing(lengths, capacity)
    saved = np.zeros(len(keys), np.int64)
    saved[0] = max(np.count_nonzero(new_offsets) - np.count_nonzero(offsets), 0)
    if saved[0]:
        sequence_ids, offsets = keys[bin_ids], new_offsets
    unique_ids, inverse = np.unique(sequence_ids, return_inverse=True)
    is_full = (np.bincount(inverse, lengths) == capacity)[inverse]
    certified = is_full | (len(unique_ids) == sequence_lower_bound(lengths, capacity))
    columns = [keys, lengths, sequence_ids, offsets, certified, saved]
    return pa.table(
        columns, ["key", "length", "sequence_id", "offset", "certified", "saved"]
    )
