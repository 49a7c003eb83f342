"""Issue tracker views, metrics and reports over the tables in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from musterbook.settings import REPORT_DATE
from musterbook.sources.tables import Tables
from musterbook.tracker import (
    access,
    activity,
    integrity,
    projects,
    searches,
    stats,
    storage,
)


def _register_temp_view(name: str, rows: DataFrame) -> DataFrame:
    rows.createOrReplaceTempView(name)
    return rows


def stats_growth(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the stored daily stats as forward-filled series with 1-day and 28-day changes."""
    return stats.stats_growth(Tables(spark, data_dir).daily_stats, as_of)


def stats_backfill(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Backfill daily stats from creation timestamps to cover missing days and metrics."""
    tables = Tables(spark, data_dir)
    return stats.backfill_stats(
        tables.daily_stats, tables.issues, tables.records, as_of
    )


def project_health(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return open, overdue and unassigned issue counts and median resolution time per project."""
    tables = Tables(spark, data_dir)
    return projects.project_health(tables.issues, tables.catalog, as_of)


def project_backlog_monthly(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count opened, resolved and outstanding issues per project and month."""
    return projects.project_backlog_monthly(Tables(spark, data_dir).issues, as_of)


def approx_resolution_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate resolution time percentiles per issue type and priority."""
    return projects.approx_resolution_quantiles(Tables(spark, data_dir).issues)


def attachment_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attachment storage per project and the amount uploaded by former employees."""
    tables = Tables(spark, data_dir)
    return storage.attachment_storage(tables.records, tables.issues, tables.mirror)


def storage_forecast(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each project's attachment storage growth and 12-month forecast."""
    tables = Tables(spark, data_dir)
    return storage.storage_forecast(tables.records, tables.issues, as_of)


def effective_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective login per username, resolving duplicates by directory precedence."""
    tables = Tables(spark, data_dir)
    return access.effective_users(tables.users, tables.catalog)


def leavers_with_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active logins whose directory account is deleted or disabled."""
    tables = Tables(spark, data_dir)
    return access.leavers_with_access(tables.users, tables.mirror)


def dormant_users(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return active logins unused for over 90 days, whose licences could be reclaimed."""
    tables = Tables(spark, data_dir)
    return access.dormant_users(tables.users, tables.user_attributes, as_of)


def orphaned_open_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open issues assigned to former employees, with a manager to reassign them to."""
    tables = Tables(spark, data_dir)
    return access.orphaned_open_issues(tables.issues, tables.catalog, tables.mirror)


def orphaned_shared_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shared filters whose author can no longer maintain them."""
    tables = Tables(spark, data_dir)
    return access.orphaned_shared_filters(
        tables.filters, tables.shares, tables.users, tables.mirror
    )


def filter_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the projects, statuses, users and issues referenced by saved filters exist."""
    tables = Tables(spark, data_dir)
    return searches.filter_dependencies(
        tables.filters, tables.catalog, tables.issues, tables.users, tables.mirror
    )


def department_issue_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return issue counts and mean resolution time by reporter and assignee department."""
    tables = Tables(spark, data_dir)
    return activity.department_issue_flow(tables.issues, tables.mirror)


def activity_by_department_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly activity, attributed to each author's department as of the record date."""
    tables = Tables(spark, data_dir)
    return activity.activity_by_department_asof(
        tables.records, tables.feed, tables.mirror
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tracker's daily and rolling 30-day active users."""
    return activity.approx_active_users(Tables(spark, data_dir).records)


def tracker_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, dangling and ambiguous foreign key references in the tracker tables."""
    return integrity.tracker_reference_audit(Tables(spark, data_dir))
