"""Workforce reports over the tables in ``data_dir``."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from musterbook.settings import REPORT_DATE
from musterbook.sources.tables import Tables
from musterbook.workforce import headcount, identity, leavers, offboarding, turnover


def employees_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts per region, sorted by descending count."""
    return headcount.employees_by_region(Tables(spark, data_dir).mirror)


def employees_per_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts per office, labelled by its four-character site code."""
    return headcount.employees_per_office(Tables(spark, data_dir).mirror)


def reports_by_vp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts per vice president."""
    return headcount.reports_by_vp(Tables(spark, data_dir).mirror)


def workforce_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headcount for every combination of region, country and department, with subtotals."""
    return headcount.workforce_cube(Tables(spark, data_dir).mirror)


def recent_terminations(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the full mirror rows of employees who left in the last month."""
    return leavers.recent_terminations(Tables(spark, data_dir).mirror, as_of)


def terminations_detail(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """List employees who left in the last month, with their account age."""
    return leavers.terminations_detail(Tables(spark, data_dir).mirror, as_of)


def terminations_by_country(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count employees who left in the last month, per country."""
    return leavers.terminations_by_country(Tables(spark, data_dir).mirror, as_of)


def former_accounts(
    spark: SparkSession, data_dir: str, usernames: Collection[str] | None = None
) -> DataFrame:
    """Return the last known details of deleted accounts, flagging those still in the tracker."""
    tables = Tables(spark, data_dir)
    return leavers.former_accounts(tables.mirror, tables.users, usernames)


def offboarding_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days between last tracker activity, disabling and removal for each leaver."""
    tables = Tables(spark, data_dir)
    return offboarding.offboarding_lag(tables.mirror, tables.feed, tables.records)


def joiners_leavers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count joiners and leavers per month."""
    return turnover.joiners_leavers(Tables(spark, data_dir).mirror)


def monthly_attrition(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute month-end headcount and attrition rate per region."""
    return turnover.monthly_attrition(Tables(spark, data_dir).mirror, as_of)


def cohort_retention(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the yearly retention rate of each hire-year cohort, per company."""
    return turnover.cohort_retention(Tables(spark, data_dir).mirror, as_of)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that belong to the same person, so each person can be counted once."""
    return identity.identity_clusters(Tables(spark, data_dir).mirror)


def rehire_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each live account to the deleted account most likely to belong to the same person."""
    return identity.rehire_candidates(Tables(spark, data_dir).mirror)
