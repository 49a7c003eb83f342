"""Test the operators with production parameters on sample, edge-case and empty datasets."""

import hashlib
import html
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from musterbook.definitions import load_sql_definition
from musterbook.llm import queries
from musterbook.llm.__main__ import main
from tests.support.compare import assert_matches_sql, run_sql
from tests.support.parallel import run_concurrently


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_verdicts,
        queries.deduplicated_passages,
        queries.filter_interactions,
    ],
)
def test_result_matches_sql_definition(spark, sample_dir, query):
    assert_matches_sql(
        query(spark, sample_dir), sample_dir, load_sql_definition(query.__name__)
    )


@pytest.fixture(scope="module")
def runs_on_nulls(request, spark, sample_dir, tmp_path_factory):
    def run_query(name, rows):
        # Include a space in the path to exercise escaping in file URIs.
        data_dir = tmp_path_factory.mktemp(f"{name} {rows}", numbered=False)
        for table in ("documents", "labels", "benchmark", "pages", "conversations"):
            schema = pq.read_schema(f"{sample_dir}/{table}.parquet")
            pq.write_table(
                pa.Table.from_pylist([{}] * rows, schema), data_dir / f"{table}.parquet"
            )
        nulls = pa.nulls(rows, pa.string())
        pq.write_table(
            pa.table({"path": nulls, "text": nulls}), data_dir / "files.parquet"
        )
        return queries.QUERIES[name](spark.newSession(), str(data_dir)).collect()

    yield from run_concurrently(request, run_query)


@pytest.mark.parametrize("rows", [0, 2])
@pytest.mark.parametrize("name", queries.QUERIES)
def test_queries_handle_empty_tables_and_all_null_rows(runs_on_nulls, name, rows):
    expected = {"contaminated_documents": 0, "filter_interactions": rows and 600}.get(
        name, rows
    )
    assert len(runs_on_nulls[name, rows].result()) == expected


def test_cli_writes_complete_result(spark, sample_dir, target):
    main(["secret_findings", "--data", sample_dir, "--out", target])
    ids_df = spark.read.parquet(target).select("doc_id")
    assert_matches_sql(ids_df, sample_dir, "SELECT doc_id FROM documents")


def test_language_model_outperforms_unigram_baseline_on_held_out_text(
    spark, sample_dir
):
    held_out_df = queries.language_model_scores(spark, sample_dir).filter("held_out")
    assert held_out_df.selectExpr("sum(score) / sum(base_score)").first()[0] < 0.85


def test_packing_efficiency_exceeds_99_percent(spark, sample_dir):
    plan_df = queries.packing_plan(spark, sample_dir)
    assert (
        plan_df.selectExpr("sum(length) / 1024 / count(DISTINCT sequence_id)").first()[
            0
        ]
        > 0.99
    )


def test_detects_every_verbatim_benchmark_item(spark, sample_dir):
    expected_sql = "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    result_df = queries.contaminated_documents(spark, sample_dir).select(
        "doc_id", "item_id"
    )
    assert_matches_sql(result_df, sample_dir, expected_sql)


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(page_html):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        lines = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    _, pages = run_sql(sample_dir, "SELECT page_id, html FROM pages")
    result_df = queries.page_texts(spark, sample_dir).select("page_id", "text")
    assert dict(result_df.collect()) == {
        page_id: extract_article(page_html) for page_id, page_html in pages
    }


def test_digests_match_documented_format(spark, tmp_path):
    # The token is fake test data.
    columns = {"doc_id": [1, 2], "text": ["é token=" + "a1" * 12, None]}
    pq.write_table(pa.table(columns), tmp_path / "documents.parquet")
    secret_row, null_text_row = (
        queries.secret_findings(spark, str(tmp_path)).orderBy("doc_id").collect()
    )
    spans = "assign:2:32,hex:8:32"
    assert secret_row == (1, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)
    assert null_text_row == (2, 0, 0, 0, hashlib.sha256().hexdigest(), "")
    fingerprints = dict(
        queries.near_duplicates(spark, str(tmp_path)).drop("component_id").collect()
    )
    assert fingerprints == {
        1: xxhash.xxh64_hexdigest(columns["text"][0].encode(), 42),
        2: "0" * 16,
    }


def test_assignment_span_covers_name_through_end_of_value(spark, tmp_path):
    # The keys and passwords are fake test data.
    expected = {
        "𠮷 API_Key' :  'hunter2' passwd=short": "assign:2:22",
        "my_secret=AKIA" + "Q7" * 8: "assign:3:30,access:10:30",
        "a1" * 12 + "apikey:hunter2": "hex:0:25,assign:24:38",
    }
    columns = {"doc_id": range(len(expected)), "text": list(expected)}
    pq.write_table(pa.table(columns), tmp_path / "documents.parquet")
    actual = queries.secret_findings(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(row.spans, row.base_sha256) for row in actual] == [
        (spans, hashlib.sha256(spans.encode()).hexdigest())
        for spans in expected.values()
    ]
