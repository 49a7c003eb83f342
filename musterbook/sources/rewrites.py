"""Rewrite the rows of an append-only directory without modifying its files.

A committed version supersedes the files landed so far and lists them in its commit metadata.
Readers see that version plus any files landed since. Superseded files can be deleted at any time.
"""

from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from musterbook.sources.files import file_identity_expr
from musterbook.sources.versions import VersionedTable

_REPLACES = "replaces"
# Use the file name instead of the path, so files are still recognised after the table is moved.
_FILE_IDENTITY_EXPR = file_identity_expr("file_name")


def is_rewrite(table: VersionedTable) -> bool:
    """Return whether a versioned table is a rewrite, to be combined with files landed later."""
    return _REPLACES in table.progress


@dataclass(frozen=True)
class GrowingTable:
    """Scans of the ``landed`` files, combined with a ``stored`` table that supersedes some of them."""

    stored: VersionedTable
    landed: list[DataFrame]

    def parts(self) -> list[DataFrame]:
        """Return the scans that make up the table. Superseded files are pruned without being opened."""
        if not self.stored.exists:
            return self.landed
        if not is_rewrite(self.stored):
            return [self.stored.read()]
        is_replaced = expr(_FILE_IDENTITY_EXPR).isin(self.stored.progress[_REPLACES])
        return [self.stored.read(), *(df.filter(~is_replaced) for df in self.landed)]

    def read(self, *columns: str) -> DataFrame:
        """Select the given columns or SQL expressions from each scan and union the results."""
        return reduce(DataFrame.union, (df.selectExpr(*columns) for df in self.parts()))

    def replace_by(self, df: DataFrame) -> DataFrame:
        """Commit ``df`` in place of the table's current contents and return the committed rows."""
        file_ids = [
            file_id for landed_df in self.landed for file_id, _ in _files(landed_df)
        ]
        return self.stored.commit(df, progress={_REPLACES: sorted(set(file_ids))})

    def superseded(self) -> list[str]:
        """List the paths of superseded files and earlier versions that still exist."""
        replaced_ids = set(self.stored.progress.get(_REPLACES, ()))
        landed_files = (file for df in self.landed for file in _files(df))
        replaced_paths = (
            unquote(path) for file_id, path in landed_files if file_id in replaced_ids
        )
        earlier_versions = filter(self.stored.holds, range(1, self.stored.version))
        return [*sorted(replaced_paths), *map(self.stored.location, earlier_versions)]


def _files(df: DataFrame) -> list[tuple[str, str]]:
    """Collect each file's ID and path. This is no more data than Spark holds to plan the scan."""
    return (
        df.selectExpr(_FILE_IDENTITY_EXPR, "_metadata.file_path").distinct().collect()
    )
