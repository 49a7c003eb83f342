"""Track account status changes incrementally, so cost scales with the batch, not the history.

Each entry is logged with a link to its ``previous`` entry. A late-arriving entry can only move that
link forward, so the log is append-only: a correction is a new row, and the maximum link is current.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from musterbook.directory.entries import filter_dated_entries, latest_entries
from musterbook.directory.history import with_previous_values
from musterbook.operators.joins import lookup_join
from musterbook.sources.appends import DayLog
from musterbook.sources.tables import empty_table
from musterbook.streaming.runner import BatchId, Pace, StreamJob
from musterbook.workspace import materialize

# Field order matters: structs of these fields must sort in the same order as their entries.
_STATUS_SCHEMA = {
    "when_changed": "string",
    "seq": "bigint",
    "changed": "date",
    "is_active": "boolean",
}
_STATUS_ENTRY_SCHEMA = {"username": "string", **_STATUS_SCHEMA}
_LINK_SCHEMA = {
    **_STATUS_ENTRY_SCHEMA,
    "previous": f"struct<{', '.join(map(': '.join, _STATUS_SCHEMA.items()))}>",
}
_IS_CHANGE = "is_active != previous.is_active"


def stream_status_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Maintain ``status_changes``, which records each time an account is disabled or re-enabled.

    An in-order entry needs only the account's latest entry from ``last_status``. A late-arriving
    entry can add, update or remove result rows, so the log is re-read from its date onward.
    """
    job = StreamJob(spark, "status_changes", source, target, pace)
    status_log = DayLog(spark, job.path("status_log"), _LINK_SCHEMA, "changed")
    change_log = DayLog(spark, job.path(job.name), _LINK_SCHEMA, "changed")

    def process_batch(batch_df: DataFrame, _: BatchId) -> None:
        table = job.table("last_status")
        last_status = (
            table.read() if table.exists else empty_table(spark, _STATUS_ENTRY_SCHEMA)
        )
        entries = materialize(
            filter_dated_entries(batch_df).select(*_STATUS_ENTRY_SCHEMA)
        )
        new_links = materialize(_find_new_links(entries, last_status, status_log))
        # Write order matters on replay: each write implies that the earlier ones completed.
        change_log.append(new_links.filter(f"{_IS_CHANGE} OR corrects"))
        status_log.append(new_links)
        table.commit(latest_entries(entries.union(last_status), list(_STATUS_SCHEMA)))

    job.for_each_batch(job.stream("directory_feed"), process_batch)
    return (
        _get_latest_links(change_log.read())
        .filter(_IS_CHANGE)
        .selectExpr(
            "seq",
            "username",
            "changed AS change_day",
            "if(is_active, 'enabled', 'disabled') AS change",
            "previous.seq AS previous_seq",
        )
    )


def _get_latest_links(links: DataFrame) -> DataFrame:
    return links.groupBy(*_STATUS_ENTRY_SCHEMA).agg(expr("max(previous) AS previous"))


def _find_new_links(
    entries: DataFrame, last_status: DataFrame, status_log: DayLog
) -> DataFrame:
    """Return the links to append for ``entries``; ``corrects`` flags updates to logged links."""
    start_dates = entries.groupBy("username").agg(expr("min(changed) AS since"))
    affected_accounts = materialize(start_dates.join(last_status, "username", "left"))
    late_accounts = affected_accounts.filter("since <= changed").select(
        "username", "since"
    )
    (min_date,) = late_accounts.selectExpr("min(since)").first()
    recent_links = (
        status_log.read_from(min_date)
        if min_date
        else empty_table(entries.sparkSession, _LINK_SCHEMA)
    )
    logged_links = _get_latest_links(
        lookup_join(recent_links, late_accounts, "username", how="inner").filter(
            "changed >= since"
        )
    )

    # The entry preceding an account's reprocessed date range is either its latest entry or the
    # ``previous`` of the first logged entry in that range.
    previous_entries = lookup_join(
        logged_links.select("username", "previous.*"), late_accounts, "username"
    )
    boundary_entries = affected_accounts.unionByName(previous_entries).filter(
        "changed < since"
    )
    entries_to_link = entries.union(
        logged_links.select(*_STATUS_ENTRY_SCHEMA)
    ).distinct()
    timeline = entries_to_link.selectExpr("*", "true AS revisited")
    timeline = timeline.union(
        boundary_entries.selectExpr(*_STATUS_ENTRY_SCHEMA, "false")
    )
    recomputed_links = with_previous_values(
        timeline.withColumn("entry", struct(*_STATUS_SCHEMA)), "entry"
    )
    existing_links = logged_links.selectExpr(
        "seq", "previous AS held", "true AS corrects"
    )
    return (
        recomputed_links.filter("revisited")
        .join(existing_links, "seq", "left")
        .filter("corrects IS NULL OR held IS DISTINCT FROM previous_entry")
        .selectExpr(*_STATUS_ENTRY_SCHEMA, "previous_entry AS previous", "corrects")
    )
