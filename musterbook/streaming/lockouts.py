"""Detect tracker activity shortly after an account is disabled in the directory.

Spark's stream-stream join is unsuitable here. With unbounded lateness it would keep both streams
in the state store indefinitely, and it would join every record of a busy account to all its lock
events. Instead, each side is logged by day and the two are matched with as-of joins.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from musterbook.directory.entries import valid_entries
from musterbook.functions.accounts import DISABLED
from musterbook.functions.entries import parse_ldap_timestamp
from musterbook.operators.joins import as_of_join, lookup_join
from musterbook.plans.concurrency import meanwhile
from musterbook.sources.appends import AppendTable, DayLog
from musterbook.streaming.runner import BatchId, Pace, StreamJob
from musterbook.workspace import materialize

_LOCK_SCHEMA = {"author": "string", "locked_at": "timestamp_ntz"}
_RECORD_SCHEMA = {
    "source_table": "string",
    "id": "bigint",
    "author": "string",
    "created": "timestamp_ntz",
}
# Records are partitioned by creation day. A lock goes to both days its 24-hour window overlaps.
_PARTITION_SCHEMA = {"day": "date"}
_AUTHOR_DAY_KEYS = ("author", "day")


def stream_activity_after_disable(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Return records created within 24 hours after a lock on their author, with the lock time.

    A lock is any directory entry that shows the account as disabled.
    """
    job = StreamJob(spark, "activity_after_disable", source, target, pace)
    lock_log = DayLog(
        spark, job.path("lock_log"), _LOCK_SCHEMA | _PARTITION_SCHEMA, "day"
    )
    record_log = DayLog(
        spark, job.path("record_log"), _RECORD_SCHEMA | _PARTITION_SCHEMA, "day"
    )
    matches_table = AppendTable(
        spark, job.path(job.name), _RECORD_SCHEMA | _LOCK_SCHEMA
    )

    def process_batch(batch_df: DataFrame, _: BatchId) -> None:
        events_df = materialize(batch_df)
        new_locks_df = events_df.filter("locked_at IS NOT NULL")
        new_records_df = events_df.filter("created IS NOT NULL")
        known_records_df = record_log.read(record_log.days_of(new_locks_df))
        with meanwhile(spark, lambda: record_log.append(new_records_df)):
            lock_log.append(new_locks_df.distinct())
            known_locks_df = lock_log.read(lock_log.days_of(events_df))
            # Match new records against known locks, and previously logged records against new locks.
            candidates_df = _filter_to_lock_days(new_records_df, known_locks_df)
            candidates_df = materialize(
                candidates_df.union(
                    _filter_to_lock_days(known_records_df, new_locks_df)
                )
            )
            matched_df = _match_latest_lock(candidates_df, known_locks_df)
            matches_table.append_new(matched_df, ["id", "source_table", "locked_at"])

    stream_df = _union_locks_and_records(
        job.stream("directory_feed"), job.stream("tracker_records")
    )
    job.for_each_batch(stream_df, process_batch)
    return (
        matches_table.read()
        .groupBy(*_RECORD_SCHEMA)
        .agg(expr("max(locked_at) AS locked_at"))
    )


def _union_locks_and_records(feed_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Union locks and records into one stream so they share a checkpoint."""
    locks_df = (
        valid_entries(feed_df)
        .filter(DISABLED)
        .selectExpr(
            "username AS author",
            f"{parse_ldap_timestamp('when_changed')} AS locked_at",
            "changed",
        )
        .filter("locked_at IS NOT NULL")
        .selectExpr(*_LOCK_SCHEMA, "explode(array(changed, changed + 1)) AS day")
    )
    valid_records_df = records_df.filter("author IS NOT NULL AND created IS NOT NULL")
    dated_records_df = valid_records_df.selectExpr(
        *_RECORD_SCHEMA, "CAST(created AS DATE) AS day"
    )
    return locks_df.unionByName(dated_records_df, allowMissingColumns=True)


def _filter_to_lock_days(records_df: DataFrame, locks_df: DataFrame) -> DataFrame:
    lock_days_df = locks_df.select(*_AUTHOR_DAY_KEYS).distinct()
    return lookup_join(records_df, lock_days_df, *_AUTHOR_DAY_KEYS, how="semi").select(
        *_RECORD_SCHEMA, "day"
    )


def _match_latest_lock(records_df: DataFrame, locks_df: DataFrame) -> DataFrame:
    """Inner join each record to its author's latest lock in the preceding 24 hours.

    Lock times have second precision, so records in the same second share one lookup. This caps
    lookups at 86,400 per author and day, regardless of the number of records.
    """
    join_keys = (*_AUTHOR_DAY_KEYS, "second")
    keyed_df = records_df.selectExpr(
        "*", f"{_to_seconds_expr('created - INTERVAL 1 MICROSECOND')} AS second"
    )
    events_df = locks_df.selectExpr(
        *_AUTHOR_DAY_KEYS, f"{_to_seconds_expr('locked_at')} AS second", "locked_at"
    )
    latest_locks_df = as_of_join(
        keyed_df.select(*join_keys).distinct(),
        events_df.distinct(),
        _AUTHOR_DAY_KEYS,
        "second",
        "locked_at",
    )
    return lookup_join(keyed_df, latest_locks_df, *join_keys, how="inner").filter(
        "created > locked_at AND created <= locked_at + INTERVAL 24 HOURS"
    )


def _to_seconds_expr(timestamp_expr: str) -> str:
    return f"CAST(({timestamp_expr}) - TIMESTAMP_NTZ '0001-01-01 00:00:00' AS BIGINT)"
