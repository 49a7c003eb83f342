import math
from collections import Counter

import pyarrow as pa
import pytest
import xxhash

from musterbook.llm.corpus import read_table
from musterbook.llm.importance import kth_largest, select_target_documents, resample
from musterbook.llm.queries import quality_sample
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_same_rows, run_sql


def reference_sample(rows, target_texts, fraction, num_buckets=1 << 20):
    """Compute the expected ``(doc_id, n_words, log_weight, sample_key, kept)`` rows in Python."""

    def hash_features(text):
        prev_hash = 1
        for word in split_words(text):
            digest = xxhash.xxh3_128_digest(
                "".join(char.lower()[0] for char in word).encode()
            )
            word_hash = int.from_bytes(digest[:8], "little")
            for ngram_hash in (
                word_hash,
                (prev_hash * 0x9E3779B97F4A7C15 + word_hash) % 2**64,
            ):
                yield (ngram_hash >> 32) * num_buckets >> 32
            prev_hash = word_hash

    def gumbel_noise(doc_id, text):
        state = 42
        for value in (doc_id, xxhash.xxh64_intdigest((text or "").encode(), 42)):
            if value is not None:
                state = xxhash.xxh64_intdigest(
                    (value % 2**64).to_bytes(8, "little"), state
                )
        return -math.log(
            -math.log(((xxhash.xxh64_intdigest(bytes(4), state) >> 12) + 0.5) / 2**52)
        )

    def poisson_deviance(observed, expected):
        return 2 * (observed * math.log(observed / expected) - observed + expected)

    raw_counts = Counter(bucket for _, text in rows for bucket in hash_features(text))
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_features(text)
    )
    n_raw = raw_counts.total()
    n_target = target_counts.total()
    raw_probs = [
        (raw_counts[bucket] + 1 / num_buckets) / (n_raw + 1)
        for bucket in range(num_buckets)
    ]
    rates = [
        (
            target_counts[bucket] + 0.5
            if poisson_deviance(target_counts[bucket] + 0.5, expected + 0.5) > 16
            else expected
        )
        for bucket, expected in enumerate(prob * n_target for prob in raw_probs)
    ]
    total, scored_rows = sum(rates), []
    for doc_id, text in rows:
        log_weight = math.fsum(
            math.log(rates[bucket] / total / raw_probs[bucket])
            for bucket in hash_features(text)
        )
        scored_rows.append(
            (
                doc_id,
                len(split_words(text)),
                log_weight,
                log_weight + gumbel_noise(doc_id, text),
            )
        )
    threshold = sorted(row[-1] for row in scored_rows)[-math.ceil(fraction * len(rows))]
    return [(*row, row[-1] >= threshold) for row in scored_rows]


def test_resample_weights_by_likelihood_ratio_and_keeps_top_keys(spark):
    rows = [*EDGE_CASE_ROWS, (1, "good words " * 9)]
    target_rows = [(1, "Good Words " * 500), (2, None)]
    docs_df = with_conflicting_columns(documents(spark, rows))
    actual = resample(
        docs_df, documents(spark, target_rows), 0.3, buckets=256
    ).collect()
    target_texts = [text for _, text in target_rows]
    assert_same_rows(
        actual, reference_sample([row[:2] for row in rows], target_texts, 0.3, 256)
    )
    assert max(actual, key=lambda row: row.sample_key).doc_id == 1


def test_quality_sample_matches_reference(spark, sample_dir):
    _, rows = run_sql(sample_dir, "SELECT doc_id, text FROM documents")
    target_sql = "SELECT text FROM documents JOIN labels USING (doc_id) WHERE quality = 1 AND toxic = 0"
    target_texts = [text for (text,) in run_sql(sample_dir, target_sql)[1]]
    assert_same_rows(
        quality_sample(spark, sample_dir).collect(),
        reference_sample(rows, target_texts, 0.85),
    )


def test_documents_are_sampled_in_proportion_to_weight(spark):
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'a', 'b') AS text"
    )
    target_df = documents(spark, [(1, "a a a b " * 100_000)])
    sampled_rows = (
        resample(docs_df, target_df, 0.05, order=1, buckets=64).filter("kept").collect()
    )
    assert len(sampled_rows) == 2000
    assert sum(row.doc_id % 2 == 0 for row in sampled_rows) / 2000 == pytest.approx(
        0.75, abs=0.03
    )


def test_sampling_is_uniform_when_target_equals_corpus(spark):
    docs_df = documents(spark, [(n, random_text(n, 20)) for n in range(10)])
    actual = resample(docs_df, docs_df, 0.3).collect()
    assert [row.log_weight for row in actual] == pytest.approx([0] * 10, abs=1e-9)
    assert sum(row.kept for row in actual) == 3


def test_resample_predicts_held_out_labels(spark, large_dir):
    docs_df, labels_df = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    train_filter = "xxhash64(doc_id, 1) % 2 = 0"
    target_df = select_target_documents(
        docs_df, labels_df.filter(f"{train_filter} AND quality = 1"), most=1500
    )
    assert target_df.count() == 1500
    held_out_df = resample(docs_df, target_df, 0.85).join(
        labels_df.filter(f"NOT {train_filter}"), "doc_id"
    )
    retention_rates = dict(
        held_out_df.selectExpr("quality", "int(kept) k")
        .groupBy("quality")
        .avg("k")
        .collect()
    )
    assert retention_rates[1] > 0.97
    assert retention_rates[0] < 0.08


def test_word_absent_from_target_penalises_document(spark):
    # The insult is synthetic test data.
    polite_prefix = "thanks for the report " * 5
    rows = [
        (n, f"{polite_prefix}{n} you {'too' if n % 5 else 'blockhead'}")
        for n in range(2000)
    ]
    target_rows = [row for row in rows[:1000] if row[0] % 5]
    scored_df = resample(documents(spark, rows), documents(spark, target_rows), 0.8)
    sampled_ids = {row.doc_id for row in scored_df.filter("kept").collect()}
    assert sum(n % 5 > 0 for n in sampled_ids if n >= 1000) > 0.98 * 800
    assert not any(n % 5 == 0 for n in sampled_ids)


def test_small_target_retains_most_high_quality_documents(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    positives_df = labels_df.filter("quality = 1 AND toxic = 0")
    train_filter = "xxhash64(doc_id, 1) % 3 != 0"
    scored_df = resample(
        docs_df,
        select_target_documents(docs_df, positives_df.filter(train_filter)),
        0.85,
    )
    held_out_df = scored_df.join(positives_df.filter(f"NOT {train_filter}"), "doc_id")
    assert held_out_df.selectExpr("avg(int(kept))").first()[0] > 0.93


def test_target_without_words_warns_and_returns_nulls(spark):
    with pytest.warns(UserWarning, match="no sample is drawn"):
        scored_df = resample(
            documents(spark, EDGE_CASE_ROWS), documents(spark, [(1, " ")]), 0.5
        )
    assert [row[2:] for row in scored_df.collect()] == [(None, None, None)] * len(
        EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("k", [1, 3, 6, 8])
def test_kth_largest_is_exact_with_ties_and_outliers(spark, k):
    values = [-1e12, 0.5, 0.5, 0.5, 0.5 + 1e-15, 0.25, 1e9, 0.0]
    df = spark.createDataFrame(pa.table({"value": values}))
    assert kth_largest(df, "value", k) == sorted(values)[-k]
