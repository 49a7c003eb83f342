"""Read-only queries over the directory and mirror tables in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from musterbook.directory import (
    audits,
    changes,
    entries,
    history,
    managers,
    mirror,
    profiling,
)
from musterbook.functions.entries import synced_columns
from musterbook.settings import REPORT_DATE
from musterbook.sources.footers import read_column_max
from musterbook.sources.tables import Tables
from musterbook.workspace import materialize


def sync_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start of the next incremental export as a date and an LDAP timestamp."""
    max_changed = read_column_max(Tables(spark, data_dir), "account_mirror", "changed")
    return changes.sync_watermark(max_changed)


def sync_status(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Report the sync watermark, the backlog size and whether an avatar refresh is due."""
    tables = Tables(spark, data_dir)
    return changes.sync_status(tables.mirror, tables.feed, as_of)


def directory_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated entries pending for the next incremental sync."""
    tables = Tables(spark, data_dir)
    pending = changes.directory_changes(tables.feed, tables.mirror)
    return pending.select(
        "seq", "username", "when_changed", "is_active", "exported_at"
    ).distinct()


def latest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid feed entry for each account."""
    return entries.latest_entries(entries.valid_entries(Tables(spark, data_dir).feed))


def new_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the next incremental sync would insert into the mirror."""
    tables = Tables(spark, data_dir)
    mirror_df, mapping = tables.mirror, tables.mapping
    pending = changes.directory_changes(tables.feed, mirror_df, mapping=mapping)
    latest = entries.latest_entries(pending, synced_columns(mapping))
    return mirror.find_new_accounts(mirror_df, materialize(latest))


def live_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usernames that the next snapshot is expected to contain."""
    return mirror.get_live_usernames(Tables(spark, data_dir).mirror)


def missing_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live accounts that are missing from the snapshot."""
    tables = Tables(spark, data_dir)
    return mirror.missing_accounts(tables.mirror, tables.snapshot)


def account_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each mirrored account is enabled, based only on ``useraccountcontrol``."""
    return entries.account_status(
        Tables(spark, data_dir).mirror.select("username", "useraccountcontrol")
    )


def sync_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the next sync, returning each insert, changed value and deletion."""
    tables = Tables(spark, data_dir)
    return audits.preview_sync(
        tables.mirror, tables.feed, tables.snapshot, tables.mapping
    )


def mirror_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missed changes, values removed upstream and deleted accounts that reappeared."""
    tables = Tables(spark, data_dir)
    return audits.detect_mirror_drift(tables.mirror, tables.snapshot, tables.mapping)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys and missing required values in the snapshot before it is loaded."""
    return audits.find_snapshot_violations(Tables(spark, data_dir).snapshot)


def late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes too late for a daily sync. Those not superseded require a full sync."""
    return changes.late_changes(Tables(spark, data_dir).feed)


def manager_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose stored manager no longer matches their manager DN."""
    return managers.manager_changes(Tables(spark, data_dir).mirror)


def manager_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live accounts whose manager DN does not resolve to exactly one other active account."""
    return managers.manager_link_audit(Tables(spark, data_dir).mirror)


def department_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transfers between departments by month."""
    return history.department_transfers(Tables(spark, data_dir).feed)


def attribute_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the coverage of each snapshot attribute and whether it is mirrored."""
    return profiling.attribute_coverage(Tables(spark, data_dir).snapshot)


def approx_attribute_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each attribute's cardinality, to distinguish identifiers from categories."""
    return profiling.approx_attribute_cardinality(Tables(spark, data_dir).feed)


def approx_noisy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts that produce a disproportionate share of the change feed."""
    return profiling.approx_noisy_accounts(Tables(spark, data_dir).feed)
