"""Directory data profiling: attribute coverage, cardinality and high-volume accounts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, expr

from musterbook.functions.entries import ATTRIBUTES, USERNAME
from musterbook.functions.sketches import distinct_sketch
from musterbook.functions.sql import exprs, text_literal

# A frequent-items sketch of this size has an error below 0.1% of the total row count.
MAX_TRACKED_ACCOUNTS = 4096
# Sketches are merged in two stages so that no task reads one from every input split.
SKETCH_MERGE_GROUPS = 256


def attribute_coverage(entries: DataFrame) -> DataFrame:
    """Report how often each attribute is populated or blank, and whether it is mirrored."""
    # Reduce values to their metrics before deduplicating to keep the shuffle small.
    entry_metrics = entries.selectExpr(
        "seq",
        """transform(map_entries(attrs), pair -> struct(
               pair.key AS attribute, length(pair.value) AS length, trim(pair.value) = '' AS blank))
           AS measurements""",
    ).dropDuplicates(["seq"])
    mapped_attributes = ", ".join(map(text_literal, ATTRIBUTES.values()))
    return (
        entry_metrics.selectExpr("inline(measurements)")
        .filter("length IS NOT NULL")
        .groupBy("attribute")
        .agg(
            *exprs(
                f"attribute IN ({mapped_attributes}) AS mapped",
                "count(*) AS entries",
                "count_if(blank) AS blank",
                "max(length) AS max_length",
            )
        )
        .withColumn(
            "coverage", col("entries") / entries.agg(count_distinct("seq")).scalar()
        )
    )


def approx_attribute_cardinality(entries: DataFrame) -> DataFrame:
    """Estimate the number of distinct values per attribute, shuffling only sketches."""
    return (
        entries.selectExpr("explode(attrs) AS (attribute, value)")
        .filter("value IS NOT NULL")
        .groupBy("attribute")
        .agg(
            expr(f"hll_sketch_estimate({distinct_sketch('value')}) AS distinct_values")
        )
    )


def approx_noisy_accounts(entries: DataFrame, share: float = 0.005) -> DataFrame:
    """Find usernames that make up at least ``share`` of all rows, in one pass with fixed memory.

    The threshold is 25% below ``share``, a margin larger than the sketch's error bound. As a
    result, there are no false negatives, and no account below half of ``share`` is returned.
    """
    if not 0.004 <= share <= 1:
        raise ValueError(
            "share must lie between 0.004, which the sketch can resolve, and 1"
        )
    threshold = share * 3 / 4
    merged_sketch = f"approx_top_k_combine(sketch, {MAX_TRACKED_ACCOUNTS})"
    return (
        entries.selectExpr(f"{USERNAME} AS username")
        .filter("username != ''")
        .groupBy(expr(f"spark_partition_id() % {SKETCH_MERGE_GROUPS} AS merger"))
        .agg(
            *exprs(
                f"approx_top_k_accumulate(username, {MAX_TRACKED_ACCOUNTS}) AS sketch",
                "count(*) AS seen",
            )
        )
        # A global aggregate would also run on an empty feed, where merging zero sketches fails.
        .groupBy(expr("'all' AS scope"))
        .agg(
            *exprs(
                f"approx_top_k_estimate({merged_sketch}, {int(2 / share) + 1}) AS leaders",
                "sum(seen) AS total_rows",
            )
        )
        .selectExpr("inline(leaders) AS (username, estimated_rows)", "total_rows")
        .filter(f"estimated_rows >= {threshold} * total_rows")
    )
