"""Read the input tables in a data directory."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from musterbook.functions.entries import ATTRIBUTES
from musterbook.schemas import (
    FEED_SCHEMA,
    TABLE_SCHEMAS,
    get_metadata_columns,
    to_ddl,
    require_columns,
)
from musterbook.sources.files import SharedPath
from musterbook.sources.rewrites import GrowingTable, is_rewrite
from musterbook.sources.versions import VersionedTable

# Partition column of the landed feed. Invalid and undated entries go to a separate partition,
# whose name sorts after every date.
CHANGE_DAY, NO_CHANGE_DAY = "change_day", "none"
PARTITION_DAY_EXPR = (
    f"coalesce(if(reject_reason IS NULL, string(changed), NULL), '{NO_CHANGE_DAY}')"
)
# A rewritten feed stores the day in a metadata column instead.
STORED_CHANGE_DAY = f"_{CHANGE_DAY}"


def drop_metadata_columns(df: DataFrame) -> DataFrame:
    """Drop the internal metadata columns that readers of a stored table should not see."""
    metadata_columns = get_metadata_columns(df.columns)
    return df.drop(*metadata_columns) if metadata_columns else df


def empty_table(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan that uses it."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in schema.items()
    )
    return spark.range(1).filter("false").selectExpr(*null_exprs)


def _table(name: str) -> property:
    return property(lambda tables: tables.read(name), doc=f"The table ``{name}``.")


@dataclass(frozen=True)
class Tables:
    """A data directory with one Parquet file or directory, ``NAME.parquet``, per table.

    If a job has committed a newer version of a table to the same directory, that version is read.
    """

    spark: SparkSession
    folder: str

    feed = _table("directory_feed")
    snapshot = _table("directory_snapshot")
    mirror = _table("account_mirror")
    payloads = _table("avatar_payloads")
    daily_stats = _table("daily_stats")
    issues = _table("tracker_issues")
    records = _table("tracker_records")
    catalog = _table("tracker_catalog")
    users = _table("tracker_users")
    user_attributes = _table("tracker_user_attributes")
    filters = _table("saved_filters")
    shares = _table("share_permissions")

    @property
    def mapping(self) -> Mapping[str, str]:
        """The mapping from each mirror column to its source LDAP attribute."""
        return self._stored("account_mirror").progress.get("mapping", ATTRIBUTES)

    def feed_from(self, start_date: date | None) -> DataFrame:
        """Read the feed, pruning partitions before ``start_date``. Other files are read in full."""
        table = self._stored("directory_feed")
        if start_date is None or (table.exists and not is_rewrite(table)):
            return self.feed
        has_files = not table.exists or self.was_delivered("directory_feed")
        dfs = GrowingTable(
            table, self._landed_from(start_date) if has_files else []
        ).parts()
        if table.exists:
            dfs[0] = (
                dfs[0]
                .filter(f"{STORED_CHANGE_DAY} >= '{start_date}'")
                .drop(STORED_CHANGE_DAY)
            )
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else empty_table(self.spark, FEED_SCHEMA)
        )

    def has(self, name: str) -> bool:
        """Return whether the table exists as source files or as a committed version."""
        return self.was_delivered(name) or self.was_stored(name)

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        first_df, *other_dfs = self.growing(name).parts()
        return reduce(DataFrame.union, other_dfs, drop_metadata_columns(first_df))

    def growing(self, name: str) -> GrowingTable:
        """Return a ``GrowingTable`` over the table's committed version and source files."""
        table = self._stored(name)
        has_files = not table.exists or (is_rewrite(table) and self.was_delivered(name))
        return GrowingTable(table, [self.delivered(name)] if has_files else [])

    def location(self, name: str) -> str:
        """Return the data path of a table that is always replaced in full."""
        table = self._stored(name)
        return table.location() if table.exists else self._path(name)

    def was_stored(self, name: str) -> bool:
        """Return whether a job has committed a version of the table to the data directory."""
        return self._stored(name).exists

    def was_delivered(self, name: str) -> bool:
        """Return whether ``NAME.parquet`` exists in the data directory."""
        return SharedPath(self.spark, self._path(name)).exists()

    def delivered(self, name: str) -> DataFrame:
        """Read ``NAME.parquet``, ignoring any versions committed by jobs."""
        return self._files(name, self._path(name))

    def require_whole(self, name: str) -> None:
        """Raise if the table's files lack a declared column, which ``read`` would fill with nulls."""
        table = self._stored(name)
        reader = self.spark.read.option("recursiveFileLookup", True)
        df = table.read() if table.exists else reader.parquet(self._path(name))
        require_columns(name, df.columns, TABLE_SCHEMAS[name])

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table's files as a stream with its declared schema."""
        reader = self.spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name])).option(
            "recursiveFileLookup", True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file stream accepts a single file only as a glob. This glob also matches a directory.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")

    def _landed_from(self, start_date: date) -> list[DataFrame]:
        root = SharedPath(self.spark, self._path("directory_feed"))
        prefix = f"{CHANGE_DAY}="
        names = root.names()
        selected_names = [
            name for name in names if not prefix <= name < f"{prefix}{start_date}"
        ]
        paths = (
            [root.uri]
            if selected_names == names
            else [f"{root.uri}/{name}" for name in selected_names]
        )
        return [self._files("directory_feed", *paths)] if paths else []

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _files(self, name: str, *paths: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
            *paths, recursiveFileLookup=True
        )

    def _stored(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}")
