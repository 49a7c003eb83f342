"""Deduplicate substrings by removing passages that appear in an earlier document.

Each sliding window of words gets a Rabin-Karp hash. Windows are counted across the corpus, and
duplicates are merged into maximal intervals, which are removed from the texts.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from musterbook.llm.arrays import (
    to_list_array,
    segment_ids,
    concat_ranges,
    segment_starts,
    segment_sums,
)
from musterbook.llm.blocks import (
    Block,
    KeyedValues,
    compute_block_responses,
    build_document_blocks,
    read_block,
    build_aggregator,
    cogroup_with_responses,
)

# Any large odd number works as the base of a polynomial hash modulo 2**64.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_FINDINGS_SCHEMA = "n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>"


def remove_repeated_passages(
    documents_df: DataFrame, window: int = 50, min_occurrences: int = 2
) -> DataFrame:
    """Remove every window of words that also occurs in a document with a smaller ``doc_id``.

    Words must match exactly, and windows are matched against the original input in a single pass.
    A window must occur at least ``min_occurrences`` times in the corpus. Repeats within the first
    document that contains it are kept.

    Returns every input row with deduplicated ``text``, plus ``n_words`` (before removal),
    ``n_removed`` and ``removed`` (maximal intervals as zero-based word offsets, end exclusive).
    Whitespace after an interval is removed with it; all other whitespace is preserved. Null text
    stays null. Rows with the same id, including duplicate rows, are not deduplicated against each
    other. Documents with a null id have no ordering, so they are excluded from occurrence counts
    and left unchanged. See ``corpus`` for other edge cases.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    findings_schema = StructType.fromDDL(_FINDINGS_SCHEMA)
    documents_df = documents_df.drop(*findings_schema.names)
    output_schema = StructType([*documents_df.schema, *findings_schema])
    blocks = build_document_blocks(documents_df)
    aggregator = build_aggregator(blocks, np.add, np.minimum)

    def deduplicate_block(block_row: pa.Table, responses: pa.Table) -> pa.Table:
        block = read_block(block_row["documents"][0])
        windows = _windows(block, window)
        (occurrences, min_doc_id), _ = aggregator.read(windows, responses)
        is_duplicate = (occurrences >= min_occurrences) & (
            min_doc_id < windows.values[1]
        )
        return _remove_intervals(
            block, _merge_repeated_windows(block, is_duplicate, window)
        ).cast(to_arrow_schema(output_schema))

    responses = compute_block_responses(
        blocks, aggregator, lambda block: _windows(block, window)
    )
    return cogroup_with_responses(blocks, responses, aggregator).applyInArrow(
        deduplicate_block, output_schema
    )


def rolling_hashes(word_hashes: np.ndarray, window: int, base: int) -> np.ndarray:
    """Return the Rabin-Karp hash, modulo 2**64, of each sliding window of words.

    The difference of two prefix sums of ``word_hash * power`` is a window's polynomial scaled by
    the power at its start. Multiplying by that power's modular inverse cancels the factor.
    """
    num_windows = max(len(word_hashes) - window + 1, 0)
    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(
        word_hashes * np.full(len(word_hashes), base, np.uint64).cumprod(),
        out=prefix_sums[1:],
    )
    inverse_powers = np.full(num_windows, pow(base, -1, 1 << 64), np.uint64).cumprod()
    return (prefix_sums[window:] - prefix_sums[:num_windows]) * inverse_powers


def _window_counts(block: Block, window: int) -> np.ndarray:
    has_id = block.documents["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    return np.maximum(block.lengths - window + 1, 0) * has_id


def _windows(block: Block, window: int) -> KeyedValues:
    """Return ``(1, doc_id)``, keyed by hash, for each window that fits within one document."""
    counts = _window_counts(block, window)
    positions = concat_ranges(segment_starts(block.lengths), counts)
    keys, routing_hashes = (
        rolling_hashes(word_hashes, window, base)[positions]
        for word_hashes, base in zip(block.hashes, _HASH_BASES, strict=True)
    )
    doc_ids = np.repeat(
        block.documents["doc_id"].cast(pa.int64()).fill_null(0).to_numpy(), counts
    )
    return KeyedValues(keys, routing_hashes, np.stack([np.ones_like(doc_ids), doc_ids]))


def _merge_repeated_windows(
    block: Block, is_duplicate: np.ndarray, window: int
) -> pa.ListArray:
    """Merge each document's overlapping or adjacent duplicate windows into intervals."""
    counts = _window_counts(block, window)
    doc_indices = segment_ids(counts)[is_duplicate]
    positions = concat_ranges(0, counts)[is_duplicate]
    is_start = np.ones(len(positions), bool)
    is_start[1:] = (np.diff(doc_indices) != 0) | (np.diff(positions) > window)
    bounds = [positions[is_start], positions[np.roll(is_start, -1)] + window]
    interval_counts = np.bincount(doc_indices[is_start], minlength=len(counts))
    return to_list_array(
        pa.StructArray.from_arrays(bounds, ["start", "end"]), interval_counts
    )


def _remove_intervals(block: Block, intervals: pa.ListArray) -> pa.Table:
    texts = block.documents["text"]
    interval_counts = intervals.value_lengths().to_numpy()
    deduplicated = [
        _remove_word_ranges(texts[row].as_buffer(), intervals[row].values)
        for row in np.flatnonzero(interval_counts)
    ]
    deduplicated = pa.array(deduplicated, pa.binary()).cast(texts.type, safe=False)
    starts, ends = (bounds.to_numpy() for bounds in intervals.values.flatten())
    return pa.table(
        {
            **{name: block.documents[name] for name in block.documents.column_names},
            "text": pc.replace_with_mask(texts, interval_counts > 0, deduplicated),
            "n_words": block.lengths,
            "n_removed": segment_sums(ends - starts, interval_counts),
            "removed": intervals,
        }
    )


def _remove_word_ranges(text: pa.Buffer, intervals: pa.StructArray) -> bytes:
    data = np.frombuffer(text, np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_starts = np.append(
        np.flatnonzero(np.diff(in_word, prepend=False))[::2], len(data)
    )
    bounds = np.column_stack(intervals.flatten()).ravel()
    return b"".join(np.split(data, word_starts[bounds])[::2])
