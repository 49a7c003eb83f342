"""Skew-tolerant window functions that spread a hot key's ordered rows across tasks."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from musterbook.functions.sql import exprs
from musterbook.settings import heavy_key_rows, get_shuffle_partitions
from musterbook.workspace import materialize, materialize_with_counts


def with_ordered_columns(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    *,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    position: str | None = None,
    size: str | None = None,
) -> DataFrame:
    """Add window columns, partitioned by ``key`` and ordered by ``order_by``.

    ``previous`` and ``following`` map each output column to a source column, and take its nearest
    non-null value before or after the row. ``position`` names a 1-based row number column, and
    ``size`` a column with the key's row count. Ties are broken arbitrarily but consistently.

    Regular keys use a plain window. The rows of a hot key are range-partitioned into chunks that
    are processed in parallel; one summary row per chunk propagates values across chunk boundaries.
    """
    scan = _OrderedScan(
        key,
        ", ".join([*order_by, "_row"]),
        previous or {},
        following or {},
        position,
        size,
    )
    indexed_df = df.selectExpr("*", "monotonically_increasing_id() AS _row")
    materialized_df, counts = materialize_with_counts(indexed_df, total="true")
    hot_hashes = _find_hot_key_hashes(materialized_df, key, counts["total"])
    if not hot_hashes:
        return scan.within(materialized_df, key).drop("_row")

    is_hot_key = (
        f"xxhash64({key}) IN ({', '.join(f'{key_hash}L' for key_hash in hot_hashes)})"
    )
    # Range boundaries are nondeterministic, so materialize the chunks before reading them twice.
    chunked_df = materialize(
        materialized_df.filter(is_hot_key)
        .repartitionByRange(
            get_shuffle_partitions(df.sparkSession), key, *order_by, "_row"
        )
        .selectExpr("*", "spark_partition_id() AS _stretch")
    )
    regular_df = scan.within(materialized_df.filter(f"NOT {is_hot_key}"), key)
    return regular_df.unionByName(scan.across(chunked_df)).drop("_row")


def exact_median(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return ``(key, median)`` over non-null values without buffering a key's values in memory."""
    non_null_df = df.filter(
        f"{key} IS NOT NULL AND {value_col} IS NOT NULL"
    ).selectExpr(key, value_col)
    return (
        with_ordered_columns(
            non_null_df, key, [value_col], position="_rank", size="_size"
        )
        .filter("2 * _rank BETWEEN _size AND _size + 2")
        .groupBy(key)
        .agg(expr(f"avg({value_col}) AS median"))
    )


def _find_hot_key_hashes(df: DataFrame, key: str, total_rows: int) -> list[int]:
    """Return the hashes of the largest hot keys, capped at the number of shuffle partitions.

    Any key beyond that cap has fewer rows than an average partition.
    """
    threshold = heavy_key_rows(df.sparkSession)
    if total_rows <= threshold:
        return []
    key_counts = df.groupBy(expr(f"xxhash64({key}) AS key_hash")).count()
    hot_keys = key_counts.filter(f"count > {threshold}").orderBy(desc("count"))
    return [
        row.key_hash for row in hot_keys.take(get_shuffle_partitions(df.sparkSession))
    ]


@dataclass(frozen=True)
class _OrderedScan:
    """Column spec for ``with_ordered_columns``, with plain and chunked window implementations."""

    key: str
    order: str
    previous: Mapping[str, str]
    following: Mapping[str, str]
    position: str | None
    size: str | None

    def _neighbours(self) -> list[tuple[str, str, str, str]]:
        """Return ``(name, source, window function, chunk aggregate)`` per lag or lead column."""
        lag_specs = [
            (name, source, "lag", "max_by") for name, source in self.previous.items()
        ]
        lead_specs = [
            (name, source, "lead", "min_by") for name, source in self.following.items()
        ]
        return lag_specs + lead_specs

    def within(self, df: DataFrame, partition_by: str) -> DataFrame:
        """Compute the columns independently within each window partition."""
        window = f"OVER (PARTITION BY {partition_by} ORDER BY {self.order})"
        window_exprs = [
            f"{window_fn}({source}) IGNORE NULLS {window} AS {name}"
            for name, source, window_fn, _ in self._neighbours()
        ]
        if self.position:
            window_exprs.append(f"bigint(row_number() {window}) AS {self.position}")
        if self.size:
            window_exprs.append(
                f"count(*) OVER (PARTITION BY {partition_by}) AS {self.size}"
            )
        return df.selectExpr("*", *window_exprs)

    def across(self, chunked_df: DataFrame) -> DataFrame:
        """Compute the columns per chunk, then merge in summaries of the key's other chunks."""
        window = f"OVER (PARTITION BY {self.key} ORDER BY _stretch)"
        summary_exprs = []
        carry_exprs = []
        merge_exprs = {}
        for name, source, window_fn, agg_fn in self._neighbours():
            sort_key = f"if({source} IS NULL, NULL, struct({self.order}))"
            summary_exprs.append(f"{agg_fn}({source}, {sort_key}) AS {name}")
            carry_exprs.append(f"{window_fn}({name}) IGNORE NULLS {window} AS {name}")
            merge_exprs[name] = f"coalesce(own.{name}, carry.{name})"
        if name := self.position:
            summary_exprs.append(f"count(*) AS {name}")
            carry_exprs.append(f"sum({name}) {window} - {name} AS {name}")
            merge_exprs[name] = f"own.{name} + carry.{name}"
        if name := self.size:
            summary_exprs.append(f"count(*) AS {name}")
            carry_exprs.append(f"sum({name}) OVER (PARTITION BY {self.key}) AS {name}")
            merge_exprs[name] = f"carry.{name}"

        partial_df = self.within(chunked_df, f"{self.key}, _stretch").alias("own")
        # Safe to broadcast: one row per chunk plus one per hot key, at most 2x shuffle partitions.
        carry_df = chunked_df.groupBy(self.key, "_stretch").agg(*exprs(*summary_exprs))
        carry_df = broadcast(
            carry_df.selectExpr(self.key, "_stretch", *carry_exprs).alias("carry")
        )
        join_condition = (
            f"own.{self.key} <=> carry.{self.key} AND own._stretch = carry._stretch"
        )
        columns = [
            f"{merge_exprs.get(name, f'own.{name}')} AS {name}"
            for name in partial_df.columns
        ]
        return (
            partial_df.join(carry_df, expr(join_condition))
            .selectExpr(*columns)
            .drop("_stretch")
        )
