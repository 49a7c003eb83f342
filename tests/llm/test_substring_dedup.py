import random

import numpy as np
import pytest

from musterbook.llm.arrays import compress, decompress
from musterbook.llm.blocks import BLOCK_BYTES, FAN_OUT, KeyedValues, KeyAggregator
from musterbook.llm.substring_dedup import remove_repeated_passages, rolling_hashes
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sorted_tuples,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.rows import collect_by_key


def reference_substring_dedup(rows, window_size):
    def extract_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]

    min_doc_ids = {}
    for doc_id, text, *_ in rows:
        for ngram in extract_ngrams(text) if doc_id is not None else ():
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text, *_ in rows:
        indexed_ngrams = enumerate(extract_ngrams(text) if doc_id is not None else ())
        removed_positions = {
            i + k
            for i, ngram in indexed_ngrams
            if min_doc_ids[ngram] < doc_id
            for k in range(window_size)
        }
        yield doc_id, len(removed_positions), [
            word
            for i, word in enumerate(split_words(text))
            if i not in removed_positions
        ]


@pytest.mark.parametrize("settings", [{}, {BLOCK_BYTES: "500", FAN_OUT: "3"}])
def test_deduplication_matches_reference_on_edge_cases(spark, configure, settings):
    configure({**settings, "spark.sql.session.timeZone": "America/New_York"})
    rng = random.Random(1)
    rows = [
        (n, " ".join(rng.choices("aAb", k=rng.randrange(60)))) for n in range(-20, 40)
    ]
    rows += EDGE_CASE_ROWS
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduped_rows = remove_repeated_passages(docs_df, window=7).collect()
    actual = [
        (row.doc_id, row.n_removed, split_words(row.text)) for row in deduped_rows
    ]
    assert sorted_tuples(actual) == sorted_tuples(reference_substring_dedup(rows, 7))
    assert {row["_key"] for row in deduped_rows} == {"mine"}
    assert sum(row.text is None for row in deduped_rows) == 2


def test_merges_windows_into_maximal_intervals_and_preserves_other_whitespace(spark):
    passage_a = random_text(1, 70)
    passage_b = random_text(2, 50)
    short_passage = random_text(3, 49)
    rows = [
        (1, f"{passage_a} x {passage_b} y {short_passage} z {passage_a}"),
        (2, f" A\tb\n{passage_a} {passage_b}\n\nc  {short_passage}\n"),
    ]
    rows_by_id = collect_by_key(
        remove_repeated_passages(documents(spark, rows)), "doc_id"
    )
    assert (rows_by_id[1].text, rows_by_id[1].removed) == (rows[0][1], [])
    assert (rows_by_id[2].text, sorted_tuples(rows_by_id[2].removed)) == (
        f" A\tb\nc  {short_passage}\n",
        [(2, 122)],
    )


def test_respects_min_occurrences(spark):
    rows = [(1, "a b . c d"), (2, "a b , c d"), (3, "c d")]
    deduped_df = remove_repeated_passages(
        documents(spark, rows), window=2, min_occurrences=3
    )
    assert dict(deduped_df.select("doc_id", "text").collect()) == {
        1: "a b . c d",
        2: "a b , ",
        3: "",
    }


def test_rolling_hashes_match_direct_polynomial_evaluation():
    word_hashes = [2**64 - 1, 5, 2**63, 77, 12345]
    base = 0x9E3779B97F4A7C15
    expected = [
        sum(word_hashes[i + k] * base**k for k in range(3)) % 2**64 for i in range(3)
    ]
    assert (
        rolling_hashes(np.array(word_hashes, np.uint64), 3, base).tolist() == expected
    )


@pytest.mark.parametrize(
    "columns", [[[], []], [[0, 255, 256], [-1, 2**63 - 1, -(2**63)]]]
)
def test_array_compression_round_trips(columns):
    assert decompress(compress(np.array(columns, np.int64))).tolist() == columns


def test_block_pre_aggregates_hot_key():
    hot_keys = np.full(100_000, 7, np.uint64)
    occurrences = KeyedValues(hot_keys, hot_keys, np.ones((1, len(hot_keys)), int))
    requests = KeyAggregator([np.add], branches=8, levels=1).ask(0, occurrences)
    (payload,) = requests["payload"].to_pylist()
    assert decompress(payload).tolist() == [[7], [0], [100_000]]
