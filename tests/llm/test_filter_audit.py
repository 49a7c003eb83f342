import random
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count, length, lit, xxhash64

from musterbook.definitions import load_sql_definition
from musterbook.llm.counting_bloom import (
    SHARD_BYTES,
    SketchSize,
    bloom_filter_in_passes,
    build_duplicate_sketch,
)
from musterbook.llm.filter_audit import audit_filters
from musterbook.llm.queries import filter_interactions
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sorted_tuples,
    with_conflicting_columns,
)
from tests.support.compare import assert_matches_sql
from tests.support.plans import find_plan_operators

# About 40 rows are enough to push this sketch over the broadcast limit.
OVERSIZED_SKETCH = SketchSize(1 << 16, 2 * SHARD_BYTES)


def run_filter_permutations(rows, labels):
    """Apply the filters in every order: S rejects short texts, X texts with an x, E duplicates."""

    def fails_filter(name, row):
        doc_id, text = row[0], row[1] or ""
        earlier = (
            other
            for other in rows
            if None not in (doc_id, other[0]) and other[0] < doc_id
        )
        is_duplicate = any((other[1] or "") == text for other in earlier)
        return {
            "S": row[1] is not None and len(text) < 3,
            "X": "x" in text,
            "E": is_duplicate,
        }[name]

    def count_labelled(subset, label_index):
        ids = {label[0] for label in labels if label[label_index] == 1} - {None}
        return sum(row[0] in ids for row in subset)

    for source in {row[2] or "" for row in rows}:
        source_rows, steps, shapley = (
            [row for row in rows if (row[2] or "") == source],
            [],
            Counter(),
        )
        for order in map("".join, permutations("SXE")):
            remaining, already_removed = source_rows, []
            for step, name in enumerate(order, 1):
                removed = [row for row in remaining if fails_filter(name, row)]
                remaining = [row for row in remaining if not fails_filter(name, row)]
                redundant_count = sum(
                    fails_filter(name, row) for row in already_removed
                )
                exclusive_count = sum(
                    [f for f in order if fails_filter(f, row)] == [name]
                    for row in source_rows
                )
                counts = (
                    len(remaining),
                    len(removed),
                    redundant_count,
                    exclusive_count,
                )
                steps.append(
                    (
                        order,
                        step,
                        *counts,
                        count_labelled(removed, 1),
                        count_labelled(removed, 2),
                    )
                )
                shapley[name] += len(removed)
                already_removed += removed
        yield from ((source, *step, shapley[step[0][step[1] - 1]]) for step in steps)


@pytest.mark.parametrize(
    ("size", "origin"),
    [(SketchSize(), None), (OVERSIZED_SKETCH, None), (OVERSIZED_SKETCH, "source")],
)
def test_audit_matches_brute_force_permutations_on_edge_cases(spark, size, origin):
    rng = random.Random(1)
    texts = ("".join(rng.choices("abx", k=rng.randrange(5))) for _ in range(80))
    rows = [
        *EDGE_CASE_ROWS,
        *((n, text, rng.choice(["a", "", None])) for n, text in enumerate(texts)),
    ]
    labels = [
        (rng.choice([None, *range(108)]), *rng.choices([0, 1, None], k=2)) for _ in rows
    ]
    audit = audit_filters(
        with_conflicting_columns(documents(spark, rows)).withColumn(
            "origin", lit("mine")
        ),
        {"S": length("text") < 3, "X": col("text").contains("x")},
        "E",
        spark.createDataFrame(labels, "doc_id int, quality int, toxic int"),
        sketch=size,
        origin=origin and col(origin),
    )
    assert sorted_tuples(audit.collect()) == sorted_tuples(
        run_filter_permutations(rows, labels)
    )


def test_filters_match_sql_definition_at_boundary_values(spark, tmp_path):
    def make_text(num_words, num_distinct):
        return "\x0b".join(f"w{n % num_distinct}" for n in range(num_words))

    texts = [
        make_text(49, 49),
        f" {make_text(50, 50)}",
        make_text(100, 64),
        make_text(100, 65),
        "a|b",
        None,
        "",
    ]
    texts += [
        "A" + "é" * 19,
        "A" + "𠮷" * 18,
        "x" * 100_000,
        "a\xa0" * 60,
        "A" + "é" * 19,
    ]
    columns = {
        "doc_id": range(len(texts)),
        "text": texts,
        "source": map(str, range(len(texts))),
    }
    pq.write_table(
        pa.table(columns | {"_metadata": texts}), tmp_path / "documents.parquet"
    )
    labels = pa.table({"doc_id": [0, 4], "quality": [1, 0], "toxic": [0, 1]})
    pq.write_table(labels, tmp_path / "labels.parquet")
    audit = filter_interactions(spark, str(tmp_path))
    assert_matches_sql(audit, tmp_path, load_sql_definition("filter_interactions"))


@pytest.mark.parametrize(
    ("limit", "most_uncleared"), [(64 << 20, 0.01), (SHARD_BYTES, 0.03)]
)
def test_sketch_has_few_false_positives_and_no_false_negatives(
    spark, limit, most_uncleared
):
    value_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id >= 290000 THEN id - 289998 ELSE id END AS value"
    df = spark.range(0, 300_000, 1, 5).selectExpr(value_expr)
    sketch = build_duplicate_sketch(
        df, xxhash64("value"), SketchSize(max_broadcast_bytes=limit)
    )
    candidates = sketch.possible_repeats(df, xxhash64("value"))
    assert sketch.shards == 5 and sketch.bits.count() * SHARD_BYTES <= limit
    assert not find_plan_operators(candidates, "Exchange")

    def get_frequency_histogram(values_df):
        value_counts = values_df.groupBy("value").agg(count("*").alias("copies"))
        return dict(value_counts.groupBy("copies").count().collect())

    before = get_frequency_histogram(df)
    after = get_frequency_histogram(candidates)
    assert after.pop(1) < most_uncleared * before.pop(1)
    assert after == before


def test_oversized_sketch_keeps_low_false_positive_rate_without_folding(spark):
    df = spark.range(0, 1_200_000, 1, 5).selectExpr("if(id % 3 = 0, 0, id) AS value")
    size = SketchSize(max_broadcast_bytes=SHARD_BYTES)

    def get_false_positive_rate(fold):
        sketch = build_duplicate_sketch(df, xxhash64("value"), size, fold)
        candidates = sketch.possible_repeats(df, xxhash64("value"))
        assert bool(find_plan_operators(candidates, "BroadcastExchange")) == fold
        counts = dict(candidates.groupBy(col("value") == 0).count().collect())
        assert counts[True] == 400_000
        return counts[False] / 800_000

    assert (
        get_false_positive_rate(fold=False) < 0.005 < get_false_positive_rate(fold=True)
    )


def test_bloom_filter_passes_keep_all_matches_and_scan_each_file_once(spark, tmp_path):
    spark.range(0, 40_000, 1, 20).write.parquet(f"{tmp_path}/rows")
    df = spark.read.parquet(f"{tmp_path}/rows")
    df = df.select("id", xxhash64("_metadata.file_path").alias("file"))
    size = SketchSize(1024, SHARD_BYTES)
    matched_ids = []
    files_per_pass = []
    for batch in bloom_filter_in_passes(
        df, df.filter("id % 10 = 0"), xxhash64("id"), df.file, size
    ):
        assert not find_plan_operators(batch, "Exchange")
        scan = batch._jdf.queryExecution().sparkPlan().collectLeaves().head()
        files_per_pass.append(
            sum(len(partition.files()) for partition in scan.inputRDD().partitions())
        )
        matched_ids += [row.id for row in batch.collect()]
    assert (len(files_per_pass), sum(files_per_pass)) == (4, 20)
    assert set(matched_ids) >= set(range(0, 40_000, 10)) and len(matched_ids) < 4100


@pytest.mark.parametrize("names", [["E"], ["AB"], list("ABCDFG")])
def test_rejects_invalid_filter_names_or_too_many_filters(spark, names):
    with pytest.raises(ValueError, match="letter of its own"):
        audit_filters(documents(spark, []), dict.fromkeys(names, lit(True)), "E")
