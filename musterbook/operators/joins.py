"""Skew-tolerant joins for data where one key holds a large share of the rows."""

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from musterbook.settings import (
    heavy_key_rows,
    get_shuffle_partitions,
    is_skew_join_enabled,
)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup_df`` with few rows per key.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise adaptive query execution splits
    the partition of a hot or null key across tasks, but only if both sides come directly from a
    shuffle and no downstream step relies on the join's partitioning. A ``lookup_df`` just grouped
    by the join key breaks the first condition, and grouping the result by it breaks the second.
    Adding the key's hash to the join keys forces a dedicated shuffle, which satisfies both. It
    also makes keys with a long common prefix, such as DNs and URLs, much cheaper to sort.

    The join keys must have the same names and types on both sides.
    """
    warn_if_skew_join_disabled(df)
    key_hash = expr(f"xxhash64({', '.join(keys)})")
    df = df.withColumn("_hash", key_hash)
    lookup_df = lookup_df.withColumn("_hash", key_hash)
    return df.join(lookup_df, ["_hash", *keys], how).drop("_hash")


def warn_if_skew_join_disabled(df: DataFrame) -> None:
    """Warn if ``df`` is a batch DataFrame whose session has adaptive skew joins disabled."""
    if not (df.isStreaming or is_skew_join_enabled(df.sparkSession)):
        warnings.warn(
            "adaptive skew joins are off, so a hot key goes to one task", stacklevel=1
        )


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Attach to each probe its key's latest non-null ``value_col`` at or before ``time_col``.

    Ties on event time resolve to the smallest value. Both sides are unioned into one sorted
    timeline per key, which avoids a range join. Callers must first aggregate each side to a fixed
    date or time grain, which bounds the window size of even the hottest key.
    """
    timeline = events.selectExpr(
        *keys, time_col, value_col, "false AS _is_probe"
    ).unionByName(probes.selectExpr("*", "true AS _is_probe"), allowMissingColumns=True)
    keys_sql = ", ".join(keys)
    latest = f"""last({value_col}, true) OVER (
        PARTITION BY xxhash64({keys_sql}), {keys_sql} ORDER BY {time_col}, _is_probe, {value_col} DESC
        ROWS UNBOUNDED PRECEDING)"""
    return (
        timeline.withColumn(value_col, expr(latest))
        .filter("_is_probe")
        .drop("_is_probe")
    )


def repeat_rows(df: DataFrame, key: str, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column.

    This completes a one-to-many join whose many side was aggregated to counts. Large counts are
    split into chunks that are exploded by different tasks.
    """
    chunk_size = heavy_key_rows(df.sparkSession)
    return (
        df.filter(f"{count_col} > 0")
        .selectExpr(
            "*", f"explode(sequence(0L, {count_col} - 1, {chunk_size}L)) AS _done"
        )
        .repartition(get_shuffle_partitions(df.sparkSession), key, "_done")
        .selectExpr(
            "*",
            f"explode(sequence(1L, least({count_col} - _done, {chunk_size}L))) AS _copy",
        )
        .drop(count_col, "_done", "_copy")
    )
