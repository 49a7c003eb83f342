"""Daily tracker stats, stored as one row of usage metrics per day."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from musterbook.functions.sql import date_literal, exprs
from musterbook.functions.tracker import (
    ATTACHMENT,
    WORKFLOW_RUN,
    exact_sum,
    round_to_gibibytes,
)
from musterbook.operators.series import series_window, fill_calendar
from musterbook.tracker.metrics import METRICS, RECORD_COUNTS

_BACKFILL_RECORD_TYPES = ("actions", "changegroup", "changeitem", "attachments")
_METRIC_WINDOW = series_window(["metric"], "stat_date")


def pivot_stats(metrics: DataFrame, as_of: date) -> DataFrame:
    """Pivot ``(metric, value)`` rows into a single wide row dated ``as_of``."""
    metric_exprs = (
        f"max(value) FILTER (WHERE metric = '{name}') AS {name}" for name in METRICS
    )
    return metrics.selectExpr(f"{date_literal(as_of)} AS stat_date", *metric_exprs)


def upsert_daily_stats(stats: DataFrame, metrics: DataFrame, as_of: date) -> DataFrame:
    """Upsert the stats row for ``as_of``. Metrics missing from older rows are null."""
    other_days = stats.filter(f"stat_date IS DISTINCT FROM {date_literal(as_of)}")
    return pivot_stats(metrics, as_of).unionByName(other_days, allowMissingColumns=True)


def stats_growth(stats: DataFrame, as_of: date) -> DataFrame:
    """Return each stored metric as a forward-filled daily series with 1-day and 28-day changes."""
    observations = stats.unpivot("stat_date", None, "metric", "noted").filter(
        "noted IS NOT NULL"
    )
    return (
        fill_calendar(observations, ["metric"], "stat_date", "day", date_literal(as_of))
        .selectExpr(
            "metric",
            "stat_date",
            f"last(noted, true) {_METRIC_WINDOW} AS value",
            "noted IS NULL AS carried",
        )
        .selectExpr(
            "*",
            f"value - lag(value, 1) {_METRIC_WINDOW} AS change_1d",
            f"value - lag(value, 28) {_METRIC_WINDOW} AS change_28d",
        )
    )


def backfill_stats(
    stats: DataFrame, issues: DataFrame, records: DataFrame, as_of: date
) -> DataFrame:
    """Backfill daily cumulative metrics from creation times, starting at the first stored date."""
    additions = _daily_additions(stats, issues, records)
    daily_series = fill_calendar(
        additions, ["metric"], "stat_date", "day", date_literal(as_of)
    )
    running_totals = daily_series.selectExpr(
        "*", f"sum(added) {_METRIC_WINDOW} AS total"
    )

    def pivot_metric(metric: str, column: str = "total") -> str:
        return f"max({column}) FILTER (WHERE metric = '{metric}')"

    count_metrics = ("issues", *_BACKFILL_RECORD_TYPES, "workflows")
    return (
        running_totals.groupBy("stat_date")
        .agg(
            *exprs(
                f"{pivot_metric('stored')} IS NOT NULL AS begun",
                f"{pivot_metric('stored', 'added')} IS NOT NULL AS stored",
                *(
                    f"bigint(coalesce({pivot_metric(metric)}, 0)) AS {metric}"
                    for metric in count_metrics
                ),
                f"{round_to_gibibytes(pivot_metric('bytes'))} AS attachments_gb",
            )
        )
        .filter("begun")
        .drop("begun")
    )


def _daily_additions(
    stats: DataFrame, issues: DataFrame, records: DataFrame
) -> DataFrame:
    """Return ``(stat_date, metric, added)``, pre-aggregating large tables before any shuffle."""

    def aggregate_by_day(df: DataFrame, **agg_exprs: str) -> DataFrame:
        daily_totals = df.groupBy(expr("CAST(created AS DATE) AS stat_date")).agg(
            *exprs(*(f"{agg_expr} AS {name}" for name, agg_expr in agg_exprs.items()))
        )
        return daily_totals.unpivot("stat_date", None, "metric", "added")

    record_count_exprs = {
        metric: f"count_if(source_table = '{RECORD_COUNTS[metric]}')"
        for metric in _BACKFILL_RECORD_TYPES
    }
    workflow_runs = records.filter(f"{WORKFLOW_RUN} AND name IS NOT NULL")
    metric_dfs = (
        stats.selectExpr("stat_date", "'stored' AS metric", "1 AS added"),
        aggregate_by_day(issues, issues="count(*)"),
        aggregate_by_day(
            records,
            **record_count_exprs,
            bytes=exact_sum(f"if({ATTACHMENT}, filesize, NULL)"),
        ),
        aggregate_by_day(
            workflow_runs.groupBy("name").agg(expr("min(created) AS created")),
            workflows="count(*)",
        ),
    )
    return reduce(DataFrame.unionByName, metric_dfs)
