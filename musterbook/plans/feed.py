"""Tables that are derived from the directory feed alone."""

from pyspark.sql import DataFrame, SparkSession

from musterbook.directory import entries, history
from musterbook.plans.job import Job
from musterbook.schemas import FEED_SCHEMA
from musterbook.workspace import materialize, scratch_scope


def normalize_accounts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write valid feed entries to the typed ``accounts`` table and quarantine invalid ones.

    Returns both accepted and rejected rows, distinguished by ``reject_reason``.
    """
    job = Job(spark, source, target)
    feed = job.inputs.feed
    valid_df = (
        entries.normalize_accounts(feed)
        .filter("reject_reason IS NULL")
        .drop("reject_reason")
    )
    with job.quarantining("directory_feed", feed):
        committed_df = job.table("accounts").commit(valid_df)
    rejected_df = job.quarantine_table("directory_feed").read().select(*FEED_SCHEMA)
    return committed_df.unionByName(
        entries.normalize_accounts(rejected_df), allowMissingColumns=True
    )


def feed_compaction(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each account's latest valid entry to ``compacted_feed`` and return its metadata."""
    job = Job(spark, source, target)
    feed = job.inputs.feed
    with job.quarantining("directory_feed", feed):
        compacted_df = materialize(entries.compact_entries(feed))
    job.table("compacted_feed").commit(compacted_df.select(*FEED_SCHEMA))
    return compacted_df.select("username", "seq", "when_changed", "versions")


@scratch_scope()
def account_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the version history of each account's title, department, manager and status."""
    job = Job(spark, source, target)
    return job.table("account_history").commit(history.account_history(job.inputs.feed))
