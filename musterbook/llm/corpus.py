"""Shared utilities and conventions for operators on document tables.

A document is a row with an integer ``doc_id`` and a ``text``. Unless an operator says otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Ids may be null or duplicated. A document is identified by its id and text together, and rows
  that match on both get the same result.
- Empty input produces an empty result with the usual schema.
- Extra columns may have any name. If an operator passes them through, a result column replaces
  any input column with the same name.
"""

from collections.abc import Iterable
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from musterbook.operators.joins import warn_if_skew_join_disabled
from musterbook.settings import temporary_setting
from musterbook.sources.files import SharedPath
from musterbook.workspace import materialize, release

WORD = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Readers load a whole row group into memory, so keep row groups small and check their size often.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}
_SMALL_TABLE_BYTES_PER_CORE = 16 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{name}.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table that has too few files and bytes for its scan to use every core."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if not 0 < len(files) < cores:
        return df
    total_bytes = sum(SharedPath(spark, unquote(file)).size() for file in files)
    return (
        df.repartition(cores)
        if total_bytes < cores * _SMALL_TABLE_BYTES_PER_CORE
        else df
    )


def store(
    df: DataFrame, *partition_cols: str, then: Iterable[DataFrame] = ()
) -> DataFrame:
    """Materialize a corpus-sized intermediate result whose rows may be megabytes each.

    Shuffle files are cleaned up after the write, since they are no longer needed.
    """
    with temporary_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(df, *partition_cols, then=then, **_LARGE_ROW_WRITE_OPTIONS)


def bounded_sample(df: DataFrame, sample_hash: Column, max_rows: int) -> pa.Table:
    """Collect the ``max_rows`` rows with the smallest ``sample_hash``, in hash order.

    A plain top-k would fetch that many rows from every task, so prefilter on a hash threshold.
    """
    hashed = store(df.withColumn("lot", shiftrightunsigned(sample_hash, 1) / 2.0**63))
    candidates = hashed.filter(col("lot") * hashed.count() <= 2 * max_rows + 100)
    sample = (
        candidates.orderBy("lot", *df.columns).limit(max_rows).drop("lot").toArrow()
    )
    release(hashed)
    return sample


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing nulls with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def document_id() -> Column:
    """Return ``doc_id`` cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def document_key() -> Column:
    """Build a document's join key: a struct of id and text hash, which is null-safe on the id."""
    key = struct("doc_id", xxhash64(text_or_empty()))
    # Match the nullable fields of a materialized key, so joins avoid a cast and an extra shuffle.
    return key.cast("struct<doc_id: bigint, text_hash: bigint>")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing:
        name += "_"
    return name


def join_results(
    documents: DataFrame, results: DataFrame, join_key: Column
) -> DataFrame:
    """Left join ``results``, which must have at most one row per ``key``, to the documents.

    Unmatched documents get nulls. ``results`` should be materialized, so that Spark broadcasts it
    if it is small and otherwise splits skewed partitions.
    """
    warn_if_skew_join_disabled(documents)
    key_col = unique_column_name(documents, "key")
    results = results.withColumnRenamed("key", key_col)
    result_cols = [column for column in results.columns if column != key_col]
    return (
        documents.withColumn(key_col, join_key)
        .drop(*result_cols)
        .join(results, key_col, "left")
        .drop(key_col)
    )


def shuffle_join_results(
    documents: DataFrame, results: DataFrame, join_key: Column
) -> DataFrame:
    """Run ``join_results`` as a shuffle hash join, for per-document results.

    These grow with the corpus, so they are never broadcast. Each task builds a hash table of its
    own partition, which avoids sorting the texts.
    """
    return join_results(documents, results.hint("shuffle_hash"), join_key)


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column without letting the optimizer inline it into every reference."""
    return df.withColumn(name, explode(array(expr)))
