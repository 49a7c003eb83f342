"""Streaming jobs over issue tracker records."""

from pyspark.sql import DataFrame, SparkSession

from musterbook.functions.sql import exprs
from musterbook.operators.joins import lookup_join
from musterbook.schemas import RECORDS_SCHEMA
from musterbook.sources.tables import empty_table
from musterbook.streaming.runner import BatchId, Pace, StreamJob
from musterbook.tracker.metrics import record_metrics, record_tallies
from musterbook.workforce.leavers import departures
from musterbook.workspace import materialize

# Each state store partition writes one file per micro-batch, regardless of the state's size.
STATE_PARTITIONS = 16


def stream_tracker_metrics(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> DataFrame:
    """Maintain the eight metrics for the large tracker tables in ``record_metrics``.

    The streaming state has one row per record type and per workflow name. Its partition count is
    capped at ``state_partitions`` and cannot change after the first run.
    """
    job = StreamJob(spark, "record_metrics", source, target, pace)

    def write_metrics(totals: DataFrame, _: BatchId) -> None:
        job.table(job.name).commit(record_metrics(materialize(totals)))

    job.for_each_total(
        record_tallies(job.stream("tracker_records")), write_metrics, state_partitions
    )
    metrics_table = job.table(job.name)
    if metrics_table.exists:
        return metrics_table.read()
    return record_metrics(record_tallies(empty_table(spark, RECORDS_SCHEMA)))


def stream_leaver_activity(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Append records created after their author left to ``leaver_alerts``; summarize by account.

    Uses a snapshot of the mirror taken when the job starts.
    """
    job = StreamJob(spark, "leaver_alerts", source, target, pace)
    leavers = departures(job.inputs.mirror).selectExpr("username AS author", "left_on")
    alerts = lookup_join(
        job.stream("tracker_records"), leavers, "author", how="inner"
    ).filter("CAST(created AS DATE) > left_on")
    return (
        job.append(alerts, job.name)
        .groupBy(*exprs("author AS username", "left_on"))
        .agg(
            *exprs(
                "count(*) AS records",
                "min(created) AS first_seen",
                "max(created) AS last_seen",
            )
        )
    )
