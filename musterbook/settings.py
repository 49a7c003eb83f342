"""Library defaults and accessors for Spark session settings."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import SparkSession

# Default as-of date for reports and jobs. Results never depend on the system clock.
REPORT_DATE = date(2024, 3, 30)

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
AVATAR_SERVICE_CONF = "spark.musterbook.avatarService"
BUCKET_BYTES_CONF = "spark.musterbook.bucketBytes"
HEAVY_KEY_ROWS_CONF = "spark.musterbook.heavyKeyRows"


def get_avatar_service_url(spark: SparkSession) -> str:
    """Return the avatar service's base URL, which also serves the placeholder image."""
    return spark.conf.get(AVATAR_SERVICE_CONF, "https://avatars.example/avatar/")


def get_bucket_bytes(spark: SparkSession) -> int:
    """Return the average bucket size in bytes above which the mirror's bucket count is doubled."""
    return max(int(spark.conf.get(BUCKET_BYTES_CONF, str(128 << 20))), 1)


def heavy_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed and split across tasks."""
    return int(spark.conf.get(HEAVY_KEY_ROWS_CONF, "100000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_CONF))


def is_skew_join_enabled(spark: SparkSession) -> bool:
    """Return whether adaptive query execution and its skew join optimization are both enabled."""
    conf_keys = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    return all(spark.conf.get(key).lower() == "true" for key in conf_keys)


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a built-in Spark session setting and restore its previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
