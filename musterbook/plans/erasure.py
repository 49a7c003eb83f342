"""Erasure of former accounts' personal data, preserving headcount and turnover figures.

The job rewrites each table without that data, and subsequent reads see the rewritten version.
It never deletes files. ``find_superseded_paths`` lists the obsolete ones, and the erasure is
complete once the storage administrator has removed them.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from musterbook.directory import retention
from musterbook.directory.entries import parse_entries
from musterbook.directory.retention import PERSONAL_COLUMNS
from musterbook.functions.entries import USERNAME
from musterbook.functions.pictures import avatar_url
from musterbook.operators.joins import lookup_join
from musterbook.plans.changelog import changelog_table
from musterbook.plans.concurrency import meanwhile
from musterbook.plans.job import Job, MirrorStore
from musterbook.plans.pictures import invalidate_verdicts
from musterbook.schemas import FEED_SCHEMA, PAYLOADS_SCHEMA
from musterbook.settings import REPORT_DATE, get_avatar_service_url
from musterbook.sources.rewrites import GrowingTable
from musterbook.sources.tables import (
    PARTITION_DAY_EXPR,
    STORED_CHANGE_DAY,
    Tables,
    empty_table,
)
from musterbook.workspace import detach_from_scope, materialize, scratch_scope

log = logging.getLogger(__name__)

_QUARANTINE_TABLES = ("directory_feed", "directory_snapshot")
# Maps each feed-derived table to the expression that gives a row's username.
_DERIVED_TABLE_KEYS = {"accounts": "username", "compacted_feed": USERNAME}


@scratch_scope()
def former_account_erasure(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = REPORT_DATE,
    retention_days: int = 30,
) -> DataFrame:
    """Erase contact details, exports and avatars of former accounts past the retention period.

    This covers the mirror, its earlier versions and changelog, the feed and its derived tables,
    the quarantine tables and the payloads. An avatar is retained while an unexpired account shares
    its URL. An empty snapshot is rejected because it cannot show which accounts were reinstated.

    Avatar URLs derive from the mirror's email addresses, so the mirror is written after the avatars
    are erased. This makes an interrupted run safe to retry. A run with nothing left to erase writes
    nothing. Returns each account with its ``expired`` flag, personal columns, ``feed_rows`` and
    ``has_payload``.
    """
    if retention_days < 0:
        raise ValueError("the retention period cannot be negative")
    job = Job(spark, source, target)
    store = MirrorStore(job)
    mirror = store.current()
    expired = retention.find_expired_accounts(
        mirror, job.inputs.snapshot, as_of, retention_days
    )
    expired = materialize(expired)

    with meanwhile(
        spark,
        lambda: _erase_feed(job, expired),
        lambda: _erase_pictures(job, mirror, expired),
    ) as (feed_future, payloads_future):
        _erase_quarantines(job, expired)
        _erase_derived_tables(job, expired)
        _erase_changelog(job, expired)
    if not (
        store.is_stored
        and retention.find_unredacted_accounts(mirror, expired).isEmpty()
    ):
        store.store(retention.redact_expired_accounts(mirror, expired))
    _erase_earlier_versions(job, expired)
    log.info(
        "the erasure is complete once the superseded paths of %s are deleted",
        job.target,
    )
    return detach_from_scope(
        materialize(
            _audit_remaining_data(
                job, expired, feed_future.result(), payloads_future.result()
            )
        )
    )


def find_superseded_paths(spark: SparkSession, data_dir: str) -> list[str]:
    """List the paths in ``data_dir`` that no job reads and that may still contain erased data."""
    job = Job(spark, data_dir, data_dir)
    tables = Tables(spark, data_dir)
    append_tables = [
        *map(job.quarantine_table, _QUARANTINE_TABLES),
        changelog_table(job),
    ]
    input_names = filter(
        tables.has, ("directory_feed", "directory_snapshot", "avatar_payloads")
    )
    rewritable_tables = [
        *map(tables.growing, input_names),
        *(table.growing() for table in append_tables),
        *(
            GrowingTable(job.table(name), [])
            for name in ("avatar_verdicts", *_DERIVED_TABLE_KEYS)
        ),
    ]
    delivered_names = filter(
        tables.was_delivered, ("account_mirror", "directory_snapshot")
    )
    return [
        *(path for table in rewritable_tables for path in table.superseded()),
        *(
            f"{data_dir}/{name}.parquet"
            for name in delivered_names
            if tables.was_stored(name)
        ),
        *job.table("account_mirror").superseded(),
    ]


def _open_input_table(job: Job, name: str) -> GrowingTable:
    """Open an input table as the target's last erasure output plus any data landed since."""
    source_table = job.inputs.growing(name)
    is_in_place = source_table.stored.root == job.table(name).root
    return (
        source_table
        if is_in_place
        else GrowingTable(job.table(name), source_table.parts())
    )


def _erase_feed(job: Job, expired: DataFrame) -> DataFrame:
    table = _open_input_table(job, "directory_feed")
    entries = retention.flag_expired_entries(table.read(*FEED_SCHEMA), expired)
    if table.stored.exists and entries.filter("expired").isEmpty():
        return table.read(*FEED_SCHEMA)
    retained_df = parse_entries(entries.filter("NOT expired"))
    return table.replace_by(
        retained_df.selectExpr(
            *FEED_SCHEMA, f"{PARTITION_DAY_EXPR} AS {STORED_CHANGE_DAY}"
        )
    )


def _erase_pictures(job: Job, mirror: DataFrame, expired: DataFrame) -> DataFrame:
    if not job.inputs.has("avatar_payloads"):
        return empty_table(job.spark, PAYLOADS_SCHEMA)
    table = _open_input_table(job, "avatar_payloads")
    expired_urls = materialize(retention.find_expired_avatar_urls(mirror, expired))
    verdicts = job.table("avatar_verdicts")
    if (
        verdicts.exists
        and not verdicts.read().join(expired_urls, "url", "semi").isEmpty()
    ):
        invalidate_verdicts(job)
    payloads = retention.flag_expired(table.read(*PAYLOADS_SCHEMA), expired_urls, "url")
    if table.stored.exists and payloads.filter("expired").isEmpty():
        return table.read(*PAYLOADS_SCHEMA)
    return table.replace_by(payloads.filter("NOT expired").drop("expired"))


def _erase_quarantines(job: Job, expired: DataFrame) -> None:
    for table in map(job.quarantine_table, _QUARANTINE_TABLES):
        entries = retention.flag_expired_entries(table.read(), expired)
        if not entries.filter("expired").isEmpty():
            table.growing().replace_by(entries.filter("NOT expired").drop("expired"))


def _erase_derived_tables(job: Job, expired: DataFrame) -> None:
    for name, key_expr in _DERIVED_TABLE_KEYS.items():
        if (table := job.table(name)).exists:
            flagged_df = retention.flag_expired(table.read(), expired, key_expr)
            if not flagged_df.filter("expired").isEmpty():
                table.commit(flagged_df.filter("NOT expired").drop("expired"))


def _erase_changelog(job: Job, expired: DataFrame) -> None:
    """Null out expired accounts' old and new personal values while keeping the change records."""
    table = changelog_table(job)
    changes = retention.flag_expired(table.read(), expired)
    should_redact = col("expired") & col("column_name").isin(*PERSONAL_COLUMNS)
    if (
        not changes.filter(should_redact)
        .filter("coalesce(old_value, new_value) IS NOT NULL")
        .isEmpty()
    ):
        redacted_cols = {
            name: when(~should_redact, col(name)) for name in ("old_value", "new_value")
        }
        table.growing().replace_by(changes.withColumns(redacted_cols).drop("expired"))


def _erase_earlier_versions(job: Job, expired: DataFrame) -> None:
    table = job.table("account_mirror")
    for version in filter(table.holds, range(1, table.version)):
        if not retention.find_unredacted_accounts(
            table.read(version), expired
        ).isEmpty():
            table.revise(
                version, retention.redact_expired_accounts(table.read(version), expired)
            )


def _audit_remaining_data(
    job: Job, expired: DataFrame, feed: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Report the data still stored per account, using the source's email if it was redacted."""
    url_expr = avatar_url(
        "coalesce(mail, first_mail)", get_avatar_service_url(job.spark)
    )
    feed_counts = feed.groupBy(expr(f"{USERNAME} AS username")).count()
    accounts = (
        retention.flag_expired(MirrorStore(job).read(), expired)
        .join(feed_counts, "username", "left")
        .join(
            job.inputs.mirror.selectExpr("username", "mail AS first_mail"),
            "username",
            "left",
        )
        .withColumn("url", expr(url_expr))
    )
    retained_urls = payloads.selectExpr("url", "true AS kept").distinct()
    return lookup_join(accounts, retained_urls, "url").selectExpr(
        "username",
        "expired",
        *PERSONAL_COLUMNS,
        "coalesce(count, 0) AS feed_rows",
        "kept IS TRUE AS has_payload",
    )
