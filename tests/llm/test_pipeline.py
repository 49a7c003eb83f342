"""End-to-end pipeline tests on a corpus with one synthetic case per stage."""

import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from musterbook.llm.queries import TOKENIZER_NAME
from musterbook.workspace import materialize
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = random_text("item", 30)
CLEAN_DOCS = {n: random_text(n, 80) for n in range(8)}
# The password is fake test data.
BAD_DOCS = {
    10: "too short",
    11: CLEAN_DOCS[0].title(),
    12: f"{random_text(12, 60)} {BENCHMARK_ITEM}",
}
BAD_DOCS[13] = f"{random_text(13, 60)} password=hunter22"


def write_folder(spark, data_dir, rows):
    docs_df = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    with_conflicting_columns(docs_df).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [
        (n, f"Accept our cookies\n{text}", "site")
        for n, text in (CLEAN_DOCS | BAD_DOCS).items()
    ]
    return write_folder(spark, tmp_path_factory.mktemp("corpus"), rows + EDGE_CASE_ROWS)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, folder):
    input_df = docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    ids = {row.doc_id for row in docs_df.collect()}
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
        rows = docs_df.collect()
        assert docs_df.dtypes == input_df.dtypes
        assert all(row.n_chars == len(row.text) for row in rows)
        assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}
        dropped_ids.append(ids - (ids := {row.doc_id for row in rows}))
    assert dropped_ids == [{10, *range(100, 105)}, {11, 2**63 - 1}, {12}, set()]


@pytest.mark.parametrize(
    ("name", "lost"),
    [
        ("quality_rules", [100, 101, 102, 103, 104, None]),
        ("simhash_near_dedup", [101, 102, None, 105, 2**63 - 1]),
        ("benchmark_decontamination", []),
        ("secret_scan", []),
        ("best_fit_packing", []),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, folder, name, lost):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder)
    ids = [row.doc_id for row in result_df.collect() if not row.asDict().get("piece")]
    assert Counter(ids + lost) == Counter(row[0] for row in EDGE_CASE_ROWS)


def test_packed_tokens_decode_to_cleaned_text(spark, folder):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    )
    chunks = (
        corpus_pipeline.run(spark, folder).filter("doc_id BETWEEN 0 AND 99").collect()
    )
    texts = {
        row.doc_id: tokenizer.decode(np.frombuffer(row.ids, "<u4")[:-1])
        for row in chunks
    }
    assert texts == CLEAN_DOCS | {13: f"{random_text(13, 60)} password=[REDACTED]"}


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(spark, tmp_path, [])).collect() == []
