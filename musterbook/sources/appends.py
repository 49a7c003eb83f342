"""Append-only Parquet tables."""

import secrets
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from musterbook.functions.sql import date_literal, exprs, text_literal
from musterbook.schemas import to_ddl
from musterbook.sources.files import SharedPath
from musterbook.sources.rewrites import GrowingTable
from musterbook.sources.tables import empty_table
from musterbook.sources.versions import VersionedTable
from musterbook.workspace import materialize

_PARTITION_COLUMN = "period"
_DAY_PARTITIONS_PER_APPEND = 35
# Duplicate keys are hashed modulo this value, which bounds the size of the broadcast.
_KEY_HASHES = 1 << 20


@dataclass(frozen=True)
class AppendTable:
    """An append-only Parquet table, optionally partitioned by a ``period`` column such as a day."""

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    period: str | None = None

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read all rows or only the given periods. The result is empty before the first append."""
        table = self.growing()
        if not (table.landed or table.stored.exists):
            return empty_table(self.spark, self.columns)
        df = table.read(*self.columns)
        if periods is not None:
            df = df.filter(col(self.period).cast("string").isin(*periods))
        return df

    def growing(self) -> GrowingTable:
        """Combine the appended files with the sibling table that supersedes rewritten ones."""
        reader = self.spark.read.schema(to_ddl(self.columns))
        scans = (
            [reader.parquet(self.path)]
            if SharedPath(self.spark, self.path).exists()
            else []
        )
        return GrowingTable(VersionedTable(self.spark, f"{self.path}.rewritten"), scans)

    def periods_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct periods in ``df``. The result size is bounded by the date range."""
        periods = df.selectExpr(f"string({self.period})").distinct()
        return [period for (period,) in periods.collect()]

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append one row per key not yet in the table. The first key column must be non-null.

        Rows are deduplicated against the table itself, so retrying a completed or partial append
        is idempotent, and duplicates are detected however late they arrive. Rows with the same key
        must have the same period.
        """
        new_df = df.selectExpr(*self.columns).dropDuplicates(list(keys))
        if SharedPath(self.spark, self.path).exists():
            new_df = materialize(new_df).alias("fresh")
            conditions = [f"fresh.{keys[0]} = landed.{keys[0]}"]
            conditions += [f"fresh.{name} <=> landed.{name}" for name in keys[1:]]
            new_df = new_df.join(
                self._near(new_df, keys[0]).alias("landed"), exprs(*conditions), "anti"
            )
        self.append(new_df)

    def split_off_copies(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with a new, unique ``key`` and possible duplicates.

        Possible duplicates must go through ``append_new``. They include unique rows whose key hash
        collides with that of a duplicate key. Only keys are shuffled, so this is worthwhile for
        wide rows that are cheap to reread.
        """
        keys_df = df.select(key)
        if SharedPath(self.spark, self.path).exists():
            keys_df = keys_df.union(self._near(df, key).select(key))
        key_hash = pmod(xxhash64(key), lit(_KEY_HASHES))
        duplicate_keys = keys_df.groupBy(key).count().filter("count > 1")
        hashes = broadcast(
            materialize(duplicate_keys.select(key_hash.alias("_hash"))).distinct()
        )
        hash_matches = key_hash == col("_hash")
        return df.join(hashes, hash_matches, "anti"), df.join(
            hashes, hash_matches, "semi"
        )

    def append(self, df: DataFrame, rebalance: bool = True) -> None:
        """Append all rows without deduplicating. Readers must tolerate duplicates from retries.

        ``rebalance`` is unnecessary if the input is already clustered by period. Without it, each
        task writes one file per period in its partition.
        """
        df = df.selectExpr(*self.columns)
        if self.period and rebalance:
            # Rebalancing coalesces small partitions and splits large ones across tasks.
            df = df.hint("rebalance", self.period)
        # With the default attempt ID of 0, Hadoop would also commit a killed append's task files.
        attempt_id = secrets.randbelow(2**31)
        writer = df.write.option("mapreduce.job.application.attempt.id", attempt_id)
        writer.parquet(self.path, "append", self.period)

    def _near(self, df: DataFrame, column: str) -> DataFrame:
        """Read existing rows that may duplicate ``df``, pruning other partitions and row groups."""
        min_value, max_value = df.selectExpr(f"min({column})", f"max({column})").first()
        existing_df = self.read(self.periods_of(df) if self.period else None)
        return existing_df.filter(col(column).between(min_value, max_value))


@dataclass(frozen=True)
class DayLog:
    """An append-only log partitioned by the date column ``day``. Readers must tolerate duplicates.

    Each append writes its most recent days to daily partitions and earlier days to monthly ones,
    so backfilling years of history does not create thousands of small files.
    """

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    day: str

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read all rows or only the given days, pruning partitions that cannot contain them."""
        if days is None:
            return self._table.read().drop(_PARTITION_COLUMN)
        periods = {period for day in days for period in (str(day), str(day)[:7])}
        in_list = ", ".join(["NULL", *map(text_literal, sorted(periods))])
        predicate = (
            f"{_PARTITION_COLUMN} IN ({in_list}) AND string({self.day}) IN ({in_list})"
        )
        return self._table.read().filter(predicate).drop(_PARTITION_COLUMN)

    def read_from(self, day: date) -> DataFrame:
        """Read the rows on or after ``day``, pruning earlier partitions."""
        partition_filter = (
            f"{_PARTITION_COLUMN} >= '{day}' OR {_PARTITION_COLUMN} = '{str(day)[:7]}'"
        )
        predicate = f"({partition_filter}) AND {self.day} >= {date_literal(day)}"
        return self._table.read().filter(predicate).drop(_PARTITION_COLUMN)

    def days_of(self, df: DataFrame) -> list[date]:
        """Collect the sorted distinct days. The result size is bounded by the date range."""
        return sorted(day for (day,) in df.select(self.day).distinct().collect())

    def append(self, df: DataFrame) -> None:
        """Append ``df``. It is evaluated twice, so callers should materialize it first."""
        if recent_days := self.days_of(df)[-_DAY_PARTITIONS_PER_APPEND:]:
            prefix_length = f"if({self.day} >= {date_literal(recent_days[0])}, 10, 7)"
            period_expr = (
                f"left(string({self.day}), {prefix_length}) AS {_PARTITION_COLUMN}"
            )
            self._table.append(df.selectExpr("*", period_expr))

    @property
    def _table(self) -> AppendTable:
        return AppendTable(
            self.spark,
            self.path,
            {**self.columns, _PARTITION_COLUMN: "string"},
            _PARTITION_COLUMN,
        )
