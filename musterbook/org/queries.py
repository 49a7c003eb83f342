"""Organisation chart queries over the tables in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from musterbook.org import chart, defects, workload
from musterbook.settings import REPORT_DATE
from musterbook.sources.tables import Tables


def org_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every direct and indirect manager of each live account."""
    return chart.org_chart(Tables(spark, data_dir).mirror)


def org_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live account's full management chain and the reason it ends."""
    return chart.org_paths(Tables(spark, data_dir).mirror)


def org_team_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manager's span of control and the size of the organisation below them."""
    return chart.org_team_sizes(Tables(spark, data_dir).mirror)


def manager_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cycles in the reporting lines, which break an organisation chart."""
    return defects.manager_cycles(Tables(spark, data_dir).mirror)


def acting_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest active manager for accounts whose direct manager is deleted or disabled."""
    return defects.acting_managers(Tables(spark, data_dir).mirror)


def vp_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts whose recorded vice president does not match their reporting line."""
    return defects.vp_mismatches(Tables(spark, data_dir).mirror)


def org_issue_rollup(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Roll up open and overdue issue counts to every manager."""
    tables = Tables(spark, data_dir)
    return workload.org_issue_rollup(tables.issues, tables.mirror, as_of)


def issue_escalation(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find the lowest common manager of each overdue issue's assignee and reporter."""
    tables = Tables(spark, data_dir)
    return workload.issue_escalation(tables.issues, tables.mirror, as_of)
