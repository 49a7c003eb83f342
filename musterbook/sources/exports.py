"""Readers for files exported by a directory server or an export script."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from musterbook.functions.sql import text_literal
from musterbook.schemas import ENTRY_SCHEMA, to_ddl
from musterbook.sources.ldif import KEY_ATTRIBUTE, read_ldif

FORMATS = ("json", "ldif", "parquet")


def scan_directory_exports(
    spark: SparkSession,
    path: str,
    file_format: str = "json",
    attributes: Sequence[str] | None = None,
    *,
    key_attribute: str = KEY_ATTRIBUTE,
    spellings: Sequence[str] = (),
) -> DataFrame:
    """Read ``json`` lines, ``parquet`` or ``ldif`` exports, optionally keeping only ``attributes``.

    Corrupt records do not fail the read: their raw text goes in the ``unreadable`` column, which
    is null otherwise. LDIF has no entry key, so ``key_attribute`` supplies it. LDIF attribute names
    are case-insensitive, and ``spellings`` gives the canonical casing of site-specific ones.
    """
    if file_format == "ldif":
        entries_df = read_ldif(
            spark, path, key_attribute, [*spellings, *(attributes or ())]
        )
    elif file_format in FORMATS:
        entries_df = (_read_json_lines if file_format == "json" else _read_parquet)(
            spark, path
        )
    else:
        raise ValueError(
            f"unknown export format {file_format!r}; choose from {FORMATS}"
        )
    if attributes is None:
        return entries_df
    names_expr = (
        f"CAST(array({', '.join(map(text_literal, attributes))}) AS ARRAY<STRING>)"
    )
    filtered_attrs_expr = (
        f"map_filter(attrs, (name, value) -> array_contains({names_expr}, name))"
    )
    return entries_df.withColumn("attrs", expr(filtered_attrs_expr))


def _read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    parse_expr = f"""from_json(
        value, '{to_ddl(ENTRY_SCHEMA)}, broken string', map('columnNameOfCorruptRecord', 'broken'))"""
    return (
        spark.read.text(path)
        .filter("trim(value) != ''")
        # Use a generator so each line is fully parsed once, regardless of later column pruning.
        .selectExpr("value", f"inline(array({parse_expr}))")
        .selectExpr(
            *ENTRY_SCHEMA,
            "if(broken IS NOT NULL OR seq IS NULL, value, NULL) AS unreadable",
        )
    )


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(to_ddl(ENTRY_SCHEMA))
        .parquet(path)
        .selectExpr("*", "string(NULL) AS unreadable")
    )
