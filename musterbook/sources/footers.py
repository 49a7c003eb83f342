"""Read the maximum value of a column from Parquet footer statistics."""

import logging
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from musterbook.schemas import TABLE_SCHEMAS
from musterbook.sources.tables import Tables, empty_table

log = logging.getLogger(__name__)

_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def read_column_max(tables: Tables, table_name: str, column: str) -> DataFrame:
    """Return one row with the maximum of a date or numeric column, keeping the column name.

    No data pages are read if the footer statistics are usable. Spark looks them up by column
    position, so every file must have the declared column order. That is only guaranteed for a
    single file or files written by a job. Every row group also needs statistics and a non-null
    value, which can only be checked by attempting the aggregate pushdown.
    """
    footer_max = _read_max_from_footers(tables, table_name, column)
    return (
        footer_max[0] if footer_max else _aggregate_max(tables.read(table_name), column)
    )


def get_max_value(tables: Tables, table_name: str, column: str) -> Any:
    """Return the result of ``read_column_max`` as a scalar, reading each footer only once."""
    footer_max = _read_max_from_footers(tables, table_name, column)
    return (
        footer_max[1]
        if footer_max
        else _aggregate_max(tables.read(table_name), column).first()[column]
    )


def _aggregate_max(df: DataFrame, column: str) -> DataFrame:
    return df.selectExpr(f"max({column}) AS {column}")


def _read_max_from_footers(
    tables: Tables, table_name: str, column: str
) -> tuple[DataFrame, Any] | None:
    """Return the footer-only DataFrame and its value, or None if the statistics are unusable."""
    schema = TABLE_SCHEMAS[table_name]
    reader = _create_pushdown_session(tables.spark).read.option(
        "recursiveFileLookup", True
    )
    try:
        df = reader.parquet(tables.location(table_name))
        has_uniform_schema = tables.was_stored(table_name) or len(df.inputFiles()) == 1
        if has_uniform_schema and df.dtypes[: len(schema)] == list(schema.items()):
            # A union uses the session of its first input, while the scan keeps its own config.
            empty_df = empty_table(tables.spark, {column: schema[column]})
            max_df = empty_df.union(_aggregate_max(df, column))
            return max_df, max_df.collect()[0][column]
    except (Py4JJavaError, PySparkException):
        log.info(
            "the footers of %s lack statistics on %s, so the column is read",
            table_name,
            column,
        )
    return None


def _create_pushdown_session(spark: SparkSession) -> SparkSession:
    """Create a separate session so the pushdown settings do not affect other scans."""
    session = spark.newSession()
    parent_conf = spark.conf.getAll
    filesystem_conf = {
        key: parent_conf[key] for key in parent_conf if not key.startswith("spark.")
    }
    for key, value in (filesystem_conf | _PUSHDOWN_SETTINGS).items():
        session.conf.set(key, value)
    return session
