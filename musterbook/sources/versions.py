"""Versioned Parquet tables with atomic full-table replacement.

Each write is staged in its own directory and published by a small numbered commit file that points
to it. Until then, readers see the previous version. Nothing is ever overwritten.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping
from itertools import count, takewhile
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from musterbook.sources.buckets import BucketSpec
from musterbook.sources.files import SharedPath

log = logging.getLogger(__name__)


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has committed a version since this job opened the table."""


class VersionedTable:
    """A snapshot of a table taken when it is opened, plus the commits made through this instance.

    ``written_versions`` maps the versions of those commits to their directories. A job that reopens
    the table passes the same dictionary each time, so it can later clean up the versions it wrote.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        written_versions: dict[int, SharedPath] | None = None,
    ):
        self._made = {} if written_versions is None else written_versions
        self._spark = spark
        self._root = SharedPath(spark, root)
        self.version = self._latest_version()
        self._commit = self._load_commit(self.version) if self.exists else {}

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def root(self) -> str:
        return self._root.absolute()

    @property
    def buckets(self) -> BucketSpec | None:
        """The bucket spec of the latest version, or None if it is not bucketed."""
        return (
            BucketSpec(*self._commit["buckets"])
            if self._commit.get("buckets")
            else None
        )

    @property
    def progress(self) -> dict[str, Any]:
        """Each job's progress, committed atomically with the data so the two stay consistent."""
        return self._commit.get("progress", {})

    def read(self, version: int | None = None, in_buckets: bool = False) -> DataFrame:
        """Read the given version, or the latest by default.

        Reading a bucketed version with ``in_buckets`` requires permission to create catalog tables.
        """
        if not self.exists:
            raise FileNotFoundError(f"nothing has been committed to {self._root.uri}")
        commit = self._commit if version is None else self._load_commit(version)
        return self._read(commit, in_buckets)

    def location(self, version: int | None = None) -> str:
        """Return the directory of the given version, or of the latest by default."""
        commit = self._commit if version is None else self._load_commit(version)
        return f"{self._root.uri}/{commit['folder']}"

    def holds(self, version: int) -> bool:
        """Return whether the data of a committed version still exists."""
        return SharedPath(self._spark, self.location(version)).exists()

    def revise(self, version: int, df: DataFrame) -> None:
        """Replace an earlier version's data. Its old directory is then listed by ``superseded``."""
        if not 0 < version < self.version:
            raise ValueError(f"{self._root.uri} has no earlier version {version}")
        commit = {
            **self._load_commit(version),
            "folder": _new_version_folder(version),
            "buckets": None,
        }
        df.write.parquet(f"{self._root.uri}/{commit['folder']}")
        self._commit_file(version, len(self._revisions(version))).create_text(
            json.dumps(commit)
        )

    def superseded(self) -> list[str]:
        """List orphaned version directories, left by revisions or uncommitted writes."""
        if not self.exists:
            return []
        referenced_paths = set(map(self.location, range(1, self.version + 1)))
        names = (name for name in self._root.names() if name.startswith("version-"))
        return [
            path
            for name in names
            if (path := f"{self._root.uri}/{name}") not in referenced_paths
        ]

    def release_before(self, version: int) -> None:
        """Delete the data of ``written_versions`` older than ``version``, always keeping the latest."""
        for old_version in [v for v in self._made if v < min(version, self.version)]:
            self._made.pop(old_version).remove()

    def commit(
        self,
        df: DataFrame,
        *,
        then: Iterable[DataFrame] = (),
        progress: Mapping[str, Any] | None = None,
        check: Callable[[DataFrame], None] | None = None,
        buckets: BucketSpec | None = None,
    ) -> DataFrame:
        """Commit ``df`` as the next version of the table and return the committed rows.

        Additional DataFrames in ``then`` are appended sequentially as part of the same commit.
        ``check`` validates the staged data before it is published and aborts the commit by raising.
        With ``buckets``, ``df`` should be partitioned to match, and ``then`` is not supported.
        """
        version = self.version + 1
        commit = {
            "folder": _new_version_folder(version),
            "schema": df.schema.jsonValue(),
            "buckets": buckets,
            "progress": {**self.progress, **(progress or {})},
        }
        staging_path = self._root / commit["folder"]
        try:
            if buckets:
                buckets.write(df, staging_path)
            else:
                df.write.parquet(staging_path.uri)
            for extra_df in then:
                extra_df.select(*df.columns).write.parquet(staging_path.uri, "append")
            staged_df = self._read(commit, in_buckets=True)
            if check:
                check(staged_df)
        except Exception:
            staging_path.remove()
            raise
        try:
            self._commit_file(version).create_text(json.dumps(commit))
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self._root.uri} already has version {version}"
            ) from exc
        self.version, self._commit, self._made[version] = version, commit, staging_path
        log.info("committed version %d of %s", version, self._root.uri)
        return staged_df

    def _read(self, commit: Mapping[str, Any], in_buckets: bool) -> DataFrame:
        schema = StructType.fromJson(commit["schema"])
        path = self._root / commit["folder"]
        if in_buckets and commit.get("buckets"):
            return BucketSpec(*commit["buckets"]).read(self._spark, schema, path)
        return self._spark.read.schema(schema).parquet(path.uri)

    def _load_commit(self, version: int) -> dict[str, Any]:
        return json.loads(self._revisions(version)[-1].read_text())

    def _revisions(self, version: int) -> list[SharedPath]:
        revision_files = (self._commit_file(version, revision) for revision in count(1))
        return [
            self._commit_file(version),
            *takewhile(SharedPath.exists, revision_files),
        ]

    def _commit_file(self, version: int, revision: int = 0) -> SharedPath:
        suffix = f"-{revision}" if revision else ""
        return self._root / f"_commits/{version:08d}{suffix}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous from 1, so no directory listing is needed.
        """

        def is_missing(version: int) -> bool:
            return not self._commit_file(version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def _new_version_folder(version: int) -> str:
    return f"version-{version:08d}-{uuid.uuid4().hex[:12]}"
