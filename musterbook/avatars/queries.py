"""Read-only avatar queries over the tables in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from musterbook.avatars import fingerprints, flags
from musterbook.settings import REPORT_DATE
from musterbook.sources.footers import read_column_max
from musterbook.sources.tables import Tables


def avatar_check_due(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the last avatar check date and whether the next sync will run another check."""
    last_check_df = read_column_max(
        Tables(spark, data_dir), "account_mirror", "gravatar_check_date"
    )
    return flags.avatar_check_due(last_check_df, as_of)


def avatar_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live account's avatar URL."""
    return flags.avatar_urls(Tables(spark, data_dir).mirror)


def avatar_fetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each live account's avatar URL and fetch status for a downloader."""
    tables = Tables(spark, data_dir)
    return flags.avatar_fetch_list(tables.mirror, tables.payloads)


def payload_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MD5 digest of each 4,096-byte chunk of every fetched image."""
    return fingerprints.payload_fingerprints(Tables(spark, data_dir).payloads)


def payload_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chunks that match the placeholder or are duplicated within an image."""
    return fingerprints.payload_matches(Tables(spark, data_dir).payloads)


def shared_avatars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find avatars shared by multiple users, such as logos, stock images and error pages."""
    tables = Tables(spark, data_dir)
    return fingerprints.shared_avatars(
        tables.payloads, flags.avatar_urls(tables.mirror)
    )
