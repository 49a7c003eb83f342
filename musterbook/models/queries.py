"""Entry points that run the models on the tables in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from musterbook.models import (
    anomalies,
    leaver_risk,
    regions,
    resolution_time,
    segments,
    teams,
)
from musterbook.settings import REPORT_DATE
from musterbook.sources.tables import Tables

# Train/test split: train on issues resolved before this date, test on those created on or after it.
RESOLUTION_CUTOFF = date(2023, 7, 1)


def leaver_risk_model(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each account's one-year attrition risk and its actual outcome in the latest year."""
    return leaver_risk.leaver_risk_model(Tables(spark, data_dir).mirror, as_of)


def resolution_time_model(
    spark: SparkSession, data_dir: str, cutoff: date = RESOLUTION_CUTOFF
) -> DataFrame:
    """Return predicted and actual resolution hours for new issues."""
    return resolution_time.resolution_time_model(Tables(spark, data_dir).issues, cutoff)


def missing_region_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing account regions from colleagues at the same location."""
    return regions.missing_region_fill(Tables(spark, data_dir).mirror)


def usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tracker users into five usage segments for licensing and training decisions."""
    tables = Tables(spark, data_dir)
    return segments.usage_segments(tables.records, tables.issues)


def informal_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect teams from issue handoffs and compare them with departments."""
    tables = Tables(spark, data_dir)
    return teams.informal_teams(tables.issues, tables.mirror)


def unusual_directory_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomalous feed entries: bulk edits, rare edit combinations and re-enabled leavers."""
    tables = Tables(spark, data_dir)
    return anomalies.unusual_directory_changes(tables.feed, tables.mirror)
