"""NumPy and Arrow helpers for processing document batches as flat word and integer arrays."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

# About a million words. A task's working arrays use roughly 30 times this much memory.
SLICE_BYTES = 6 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: a vocabulary, flattened word indices and per-text word counts."""

    vocabulary: pa.StringArray
    numbers: np.ndarray
    lengths: np.ndarray


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of up to roughly ``target_bytes`` each, without splitting any text."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    if len(ends):
        num_slices = -(-int(ends[-1]) // target_bytes)
        stops = (
            np.unique(
                np.searchsorted(
                    ends, ends[-1] * np.arange(1, num_slices + 1) // num_slices
                )
            )
            + 1
        )
        yield from map(slice, [0, *stops[:-1].tolist()], stops.tolist())


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying ``slice_by_bytes`` to its ``text`` column."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], target_bytes):
            yield batch[row_slice]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize non-null texts on ASCII whitespace (space and U+0009 to U+000D)."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    words = TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        tokens.value_lengths().to_numpy(),
    )
    return drop_empty_words(words)


def drop_empty_words(words: TokenizedTexts) -> TokenizedTexts:
    """Remove empty words from the texts, leaving the vocabulary unchanged."""
    non_empty = (pc.binary_length(words.vocabulary).to_numpy() > 0)[words.numbers]
    return TokenizedTexts(
        words.vocabulary,
        words.numbers[non_empty],
        segment_sums(non_empty, words.lengths),
    )


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Return two independent 64-bit hashes per word, as an array of shape ``(2, n)``."""
    words = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    digests = b"".join(map(xxhash.xxh3_128_digest, words))
    return np.frombuffer(digests, "<u8").reshape(-1, 2).T.copy()


def segment_starts(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - segment_starts(lengths), lengths) + np.arange(
        lengths.sum()
    )


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment of ``values``. Empty segments sum to 0."""
    totals = np.zeros(len(lengths), np.result_type(values, np.int64))
    non_empty = lengths > 0
    totals[non_empty] = np.add.reduceat(
        values, segment_starts(lengths)[non_empty], dtype=totals.dtype
    )
    return totals


def to_list_array(
    values: pa.Array | np.ndarray, lengths: np.ndarray | Sequence[int]
) -> pa.ListArray:
    """Build an Arrow list array from flat values and segment lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def compress(columns: Sequence[np.ndarray]) -> bytes:
    """Compress equal-length integer arrays into one blob, grouping bytes by significance."""
    widths, planes = [], []
    for column in columns:
        column = column.astype("<u8")
        widths.append(max(1, (int(column.max(initial=0)).bit_length() + 7) // 8))
        planes.append(column.view(np.uint8).reshape(-1, 8)[:, : widths[-1]].T.tobytes())
    return zstandard.compress(b"".join([bytes([len(widths), *widths]), *planes]), 1)


def decompress(blob: bytes) -> np.ndarray:
    """Decode the output of ``compress`` into an int64 matrix with one row per array."""
    raw = np.frombuffer(zstandard.decompress(blob), np.uint8)
    header_size = 1 + int(raw[0])
    widths = raw[1:header_size].tolist()
    num_values = (len(raw) - header_size) // sum(widths)
    planes = iter(raw[header_size:].reshape(sum(widths), num_values))
    columns = np.zeros((len(widths), num_values, 8), np.uint8)
    for column, width in zip(columns, widths, strict=True):
        for byte_index in range(width):
            column[:, byte_index] = next(planes)
    return columns.view("<i8")[:, :, 0]
