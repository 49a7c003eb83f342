"""Tokenize documents into chunks of token ids that each fit in a training sequence."""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from musterbook.llm.arrays import (
    segment_ids,
    concat_ranges,
    split_batches,
    slice_by_bytes,
)
from musterbook.llm.corpus import document_id, text_or_empty

_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_BYTES_PER_CALL = 1 << 19
_WORDS_PER_TEXT = 256
_MAX_CACHE_BYTES = 8 << 20

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def tokenize_into_chunks(
    documents: DataFrame, tokenizer_file: str, max_length: int, end_id: int
) -> DataFrame:
    """Encode each text, append ``end_id``, and split into chunks of at most ``max_length`` tokens.

    Only a document's first chunk can be shorter than ``max_length``. Returns ``doc_id``, ``piece``
    (zero-based chunk index), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32). A null or empty text yields only ``end_id``, and duplicate rows each
    produce their own chunks. See ``corpus`` for other input edge cases.

    ``tokenizer_file`` is a ``tokenizers`` JSON file. Executors do not need access to it because
    its content, which is only vocabulary-sized, is broadcast.
    """
    if max_length < 1:
        raise ValueError("a sequence holds at least one token")
    sc = documents.sparkSession.sparkContext
    tokenizer_json = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches(batches):
            encoder = encoder or Encoder(tokenizer_json.value)
            ids, lengths = encoder.encode(batch["text"])
            ids = np.insert(ids, np.cumsum(lengths), end_id)
            yield _split_into_chunks(batch["doc_id"], ids, lengths + 1, max_length)

    return documents.select(document_id(), text_or_empty().alias("text")).mapInArrow(
        tokenize_partition, _CHUNK_SCHEMA
    )


class Encoder:
    """A tokenizer for Arrow string arrays.

    Byte-level BPE never merges across the boundary before a word's leading space. With such a
    tokenizer each distinct word is encoded once, which gives the same ids at far lower cost. The
    first words seen, which include nearly all frequent ones, are cached across batches.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))
        self._words = pa.array([], pa.string())
        self._ids = np.zeros(0, "<u4")
        self._id_bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text token counts. Texts must be non-null."""
        if self._token_bytes is None:
            return self._encode_whole(texts)
        data, text_offsets = _to_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces[~_MAY_BE_SPACE[data[spaces + 1]]]] = True
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        num_cached = len(self._words)
        words = pa.concat_arrays(
            [self._words, _from_buffers(data, word_offsets)]
        ).dictionary_encode()
        ids, id_offsets = self._encode_words(words.dictionary[num_cached:])
        id_offsets = np.append(self._id_bounds, id_offsets[1:] + len(self._ids))
        ids = np.append(self._ids, ids)
        if self._words.nbytes < _MAX_CACHE_BYTES:
            self._words, self._ids, self._id_bounds = words.dictionary, ids, id_offsets
        word_indices = words.indices.to_numpy()[num_cached:]
        token_counts = np.diff(id_offsets)[word_indices]
        token_offsets = np.append(0, np.cumsum(token_counts))[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return ids[concat_ranges(id_offsets[word_indices], token_counts)], np.diff(
            token_offsets
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated words, then recover per-word id offsets from token byte lengths."""
        data, offsets = _to_buffers(words)
        starts = offsets[:-1]
        second_byte_offsets = np.minimum(starts + 1, offsets[1:] - 1)
        is_text_start = (data[starts] != ord(" ")) | _MAY_BE_SPACE[
            data[second_byte_offsets]
        ]
        is_text_start[::_WORDS_PER_TEXT] = True
        ids, _ = self._encode_whole(
            _from_buffers(data, np.append(starts[is_text_start], len(data)))
        )
        return ids, np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, side="right"
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.zeros(0, "<u4")], []
        for row_slice in slice_by_bytes(texts, _BYTES_PER_CALL):
            batch = texts[row_slice].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            batch_ids = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), "<u4"))
            lengths += map(len, batch_ids)
        return np.concatenate(ids), np.array(lengths, np.int64)


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return the byte length per token id, or None unless the tokenizer is plain byte-level BPE."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    is_plain_bpe = (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(map(model.get, unsupported_options))
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in added_tokens
        )
    )
    if not is_plain_bpe:
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.bincount(list(byte_lengths), list(byte_lengths.values())).astype(np.int64)


def _to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets, including the end offset."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _from_buffers(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType = pa.string()
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


def _split_into_chunks(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // max_length)
    doc_index = segment_ids(chunk_counts)
    chunk_index = concat_ranges(0, chunk_counts)
    end = (
        doc_lengths[doc_index]
        - (chunk_counts[doc_index] - 1 - chunk_index) * max_length
    )
    length = np.minimum(end, max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": chunk_index.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": _from_buffers(
                ids, ids.itemsize * np.append(0, np.cumsum(length)), pa.binary()
            ),
        }
    )
