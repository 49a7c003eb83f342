import itertools
import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from musterbook.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_pieces,
    sequence_lower_bound,
)
from musterbook.llm.tokenization import Encoder, tokenize_into_chunks
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sorted_tuples,
    with_conflicting_columns,
)


def tokenizer_file(name="byte_bpe_50k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def collect_validated_sequences(packed_df, capacity):
    """Group rows by sequence ID, asserting that each sequence is contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(packed_df.collect(), key=lambda row: row.offset):
        assert row.offset == sum(
            prev_row.length for prev_row in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


def min_sequence_count(lengths, capacity):
    def next_fit(ordered_lengths):
        count = remaining = 0
        for length in ordered_lengths:
            if length > remaining:
                count, remaining = count + 1, capacity
            remaining -= length
        return count

    return min(map(next_fit, set(itertools.permutations(lengths))))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer_ids(name):
    rng = random.Random(1)
    fragments = [*"    \n\t\r'sé𠮷.1\x00\x1c\x85  　あ«", "'ll", "the", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = Encoder(Path(tokenizer_file(name)).read_text(encoding="utf-8"))
    for batch in (texts, ["", ""], [" "]):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        ids, lengths = encoder.encode(pa.array(["skipped", *batch])[1:])
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
        ] == expected


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = [*EDGE_CASE_ROWS, *((n, " a" * n) for n in (62, 63, 64, 127))]
    docs_df = with_conflicting_columns(documents(spark, rows))
    packed_df = pack_pieces(
        tokenize_into_chunks(docs_df, tokenizer_file(), 64, end_id=2), 64
    )
    collect_validated_sequences(packed_df, 64)
    unpacked = [
        (
            chunk.doc_id,
            chunk.piece,
            np.frombuffer(row.ids, "<u4")[chunk.offset :][: chunk.length],
        )
        for row in assemble_sequences(packed_df).collect()
        for chunk in row.pieces
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = []
    for doc_id, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        chunks = np.split(ids, range(len(ids) % 64 or 64, len(ids), 64))
        expected += [
            (doc_id, index, chunk.tolist()) for index, chunk in enumerate(chunks)
        ]
    assert sorted_tuples(
        (*key, ids.tolist()) for *key, ids in unpacked
    ) == sorted_tuples(expected)


def test_lower_bound_is_valid_and_tighter_than_total_length_bound():
    rng = random.Random(2)
    for _ in range(200):
        capacity = rng.randint(1, 30)
        lengths = np.array([rng.randint(1, capacity) for _ in range(6)])
        num_sequences = len(set(best_fit_decreasing(lengths, capacity)[0]))
        optimum = min_sequence_count(lengths.tolist(), capacity)
        assert sequence_lower_bound(lengths, capacity) <= optimum <= num_sequences
    assert sequence_lower_bound(np.full(30, 34), 100) == 15
    assert sequence_lower_bound(np.array([70, 70, 31, 31, 31]), 100) == 3


@pytest.mark.parametrize(
    "lengths",
    [[4, 4, 3, 3, 3, 3], [7, 7, 4, 4, 4, 10], [5, 4, 3, 2, 2, 2, 2], [6, 6, 6, 1, 3]],
)
def test_certified_packing_is_optimal(spark, lengths):
    chunks_df = spark.createDataFrame(pa.table({"length": lengths}))
    sequences = collect_validated_sequences(pack_pieces(chunks_df, 10), 10)
    is_certified = all(row.certified for rows in sequences.values() for row in rows)
    assert len(sequences) - min_sequence_count(lengths, 10) == (
        0 if is_certified else 1
    )


def test_best_fit_picks_sequence_with_least_remaining_capacity():
    first_chunk_indices, offsets = best_fit_decreasing(np.array([1, 7, 5, 4]), 10)
    assert (first_chunk_indices.tolist(), offsets.tolist()) == (
        [2, 1, 2, 2],
        [9, 0, 0, 5],
    )


def test_repacking_uncertified_partitions_reduces_sequence_count(spark):
    lengths = np.random.default_rng(3).integers(10, 60, 3000)
    chunks_df = spark.createDataFrame(
        pa.table({"length": lengths, "_row": range(3000)})
    )
    single_pass = collect_validated_sequences(
        pack_pieces(chunks_df, 100, partition_pieces=60, min_gain=1), 100
    )
    repacked = collect_validated_sequences(
        pack_pieces(chunks_df, 100, partition_pieces=60), 100
    )
    assert not all(row.certified for rows in single_pass.values() for row in rows)
    assert len(repacked) < len(single_pass)
    assert sorted(row["_row"] for rows in repacked.values() for row in rows) == list(
        range(3000)
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="no length between 1 and 10"):
        pack_pieces(spark.createDataFrame([(length,)], "length int"), 10)
