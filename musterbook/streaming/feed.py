"""Streaming jobs that ingest the directory feed and monitor its volume."""

from pyspark.sql import DataFrame, SparkSession

from musterbook.directory.entries import valid_entries
from musterbook.functions.entries import EXPORT_DAY, USERNAME, parse_ldap_timestamp
from musterbook.functions.sql import exprs
from musterbook.operators.joins import lookup_join
from musterbook.schemas import FEED_SCHEMA
from musterbook.sources.appends import AppendTable
from musterbook.streaming.runner import BatchId, Pace, StreamJob
from musterbook.workspace import materialize

_HOURLY_LOG_SCHEMA = {
    "seq": "bigint",
    "username": "string",
    "is_active": "boolean",
    "hour_start": "timestamp_ntz",
    "week": "date",
}


def stream_feed_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Write deduplicated entries to ``accepted_entries`` or quarantine and return daily counts.

    Exports arrive one day at a time, so entries without duplicates are written without a shuffle.
    """
    job = StreamJob(spark, "feed_ingest", source, target, pace)
    schema = {**FEED_SCHEMA, "username": "string", "export_day": "date"}
    accepted_table = AppendTable(
        spark, job.path("accepted_entries"), schema, "export_day"
    )

    def ingest_batch(batch_df: DataFrame, _: BatchId) -> None:
        dated_df = batch_df.selectExpr("*", f"{EXPORT_DAY} AS export_day")
        with job.quarantining("directory_feed", batch_df):
            unique_df, duplicates_df = accepted_table.split_off_copies(dated_df, "seq")
            accepted_table.append_new(valid_entries(duplicates_df), ["seq"])
            accepted_table.append(valid_entries(unique_df), rebalance=False)

    job.for_each_batch(job.stream("directory_feed"), ingest_batch)
    rejected_df = job.quarantine_table("directory_feed").read()
    return (
        accepted_table.read()
        .selectExpr("export_day", "'accepted' AS outcome", "username")
        .union(
            rejected_df.selectExpr(
                EXPORT_DAY, "reject_reason", f"nullif({USERNAME}, '')"
            )
        )
        .groupBy("export_day", "outcome")
        .agg(*exprs("count(*) AS entries", "count(DISTINCT username) AS accounts"))
    )


def stream_change_windows(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Maintain ``change_windows``: entry, account and disabled account counts per hour of change.

    Distinct counts are not additive, so each micro-batch recomputes the hours it affects.
    """
    job = StreamJob(spark, "change_windows", source, target, pace)
    hourly_log = AppendTable(spark, job.path("hourly_log"), _HOURLY_LOG_SCHEMA, "week")

    def upsert_windows(batch_df: DataFrame, _: BatchId) -> None:
        entries_df = materialize(
            _with_hour(valid_entries(batch_df)).select(*_HOURLY_LOG_SCHEMA)
        )
        hourly_log.append_new(entries_df, ["seq"])
        hours_df = entries_df.select("hour_start").distinct()
        affected_df = lookup_join(
            hourly_log.read(hourly_log.periods_of(entries_df)),
            hours_df,
            "hour_start",
            how="semi",
        )
        table = job.table(job.name)
        windows_df = _aggregate_hourly_volume(affected_df)
        if table.exists:
            windows_df = windows_df.unionByName(
                table.read().join(hours_df, "hour_start", "anti")
            )
        table.commit(windows_df)

    job.for_each_batch(job.stream("directory_feed"), upsert_windows)
    output_table = job.table(job.name)
    return (
        output_table.read()
        if output_table.exists
        else _aggregate_hourly_volume(hourly_log.read())
    )


def _with_hour(valid_df: DataFrame) -> DataFrame:
    timestamped_df = valid_df.filter(
        f"{parse_ldap_timestamp('when_changed')} IS NOT NULL"
    )
    hour_expr = parse_ldap_timestamp("concat(left(when_changed, 10), '0000')")
    return timestamped_df.selectExpr(
        "*", f"{hour_expr} AS hour_start", "trunc(changed, 'week') AS week"
    )


def _aggregate_hourly_volume(entries_df: DataFrame) -> DataFrame:
    per_account_df = entries_df.groupBy("hour_start", "username").agg(
        *exprs("count(*) AS entries", "bool_or(NOT is_active) AS disabled")
    )
    return per_account_df.groupBy("hour_start").agg(
        *exprs(
            "sum(entries) AS entries",
            "count(*) AS accounts",
            "count_if(disabled) AS disabled_accounts",
        )
    )
