"""Record daily usage metrics for the tracker."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from musterbook.operators.constraints import require_constraints
from musterbook.plans.job import Job
from musterbook.schemas import DAILY_STATS_SCHEMA
from musterbook.settings import REPORT_DATE
from musterbook.sources.tables import empty_table
from musterbook.tracker.metrics import tracker_metrics
from musterbook.tracker.stats import upsert_daily_stats


def store_daily_stats(job: Job, as_of: date) -> DataFrame:
    """Compute the tracker metrics and upsert the ``as_of`` row into the daily stats."""
    table = job.table("daily_stats")
    if table.exists:
        history = table.read()
    elif job.inputs.has("daily_stats"):
        history = job.inputs.daily_stats
    else:
        history = empty_table(job.spark, DAILY_STATS_SCHEMA)
    return table.commit(
        upsert_daily_stats(history, tracker_metrics(job.inputs), as_of),
        check=lambda staged_df: require_constraints(staged_df, "stat_date"),
    )


def daily_stats_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Upsert the tracker's 24 usage metrics into the daily stats for the given date."""
    return store_daily_stats(Job(spark, source, target), as_of)
