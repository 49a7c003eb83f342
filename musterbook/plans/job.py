"""Shared job infrastructure: input tables, output tables and a quarantine for malformed entries."""

import logging
from collections import defaultdict
from collections.abc import Mapping
from contextlib import AbstractContextManager
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from musterbook.directory.entries import rejected_entries
from musterbook.directory.managers import compute_manager_updates
from musterbook.directory.mirror import apply_changes
from musterbook.functions.entries import ATTRIBUTES
from musterbook.operators.constraints import require_constraints
from musterbook.plans.concurrency import meanwhile
from musterbook.schemas import MIRROR_SCHEMA, TABLE_SCHEMAS, get_metadata_columns
from musterbook.settings import get_bucket_bytes, get_shuffle_partitions
from musterbook.sources.appends import AppendTable
from musterbook.sources.buckets import BucketSpec
from musterbook.sources.files import SharedPath
from musterbook.sources.footers import get_max_value
from musterbook.sources.tables import Tables, drop_metadata_columns
from musterbook.sources.versions import VersionedTable
from musterbook.workspace import new_scratch_path

log = logging.getLogger(__name__)


class Job:
    """Access to a job's ``inputs`` in the source folder and output tables in the target folder."""

    def __init__(self, spark: SparkSession, source: str, target: str | None = None):
        self.spark = spark
        self.inputs = Tables(spark, source)
        self.target = target or new_scratch_path(spark, "output")
        self.versions_made: dict[str, dict[int, SharedPath]] = defaultdict(dict)
        log.info("reading %s and writing to %s", source, self.target)

    def path(self, name: str) -> str:
        return f"{self.target}/{name}"

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name), self.versions_made[name])

    def quarantine_table(self, source_table: str) -> AppendTable:
        """Return the table of full rejected entries from ``source_table`` and their reasons."""
        schema = {**TABLE_SCHEMAS[source_table], "reject_reason": "string"}
        return AppendTable(self.spark, self.path(f"quarantine/{source_table}"), schema)

    def quarantine(self, source_table: str, entries: DataFrame) -> None:
        """Append malformed ``entries`` to the quarantine table, deduplicating across runs."""
        # Each full snapshot renumbers its entries, so seq alone is not a unique key.
        dedup_key = ("seq", "entry_key", "reject_reason")
        self.quarantine_table(source_table).append_new(
            rejected_entries(entries), dedup_key
        )

    def quarantining(
        self, source_table: str, entries: DataFrame
    ) -> AbstractContextManager[None]:
        """Run ``quarantine`` concurrently with a block. Commit progress only after it exits."""
        return meanwhile(self.spark, lambda: self.quarantine(source_table, entries))


class MirrorStore:
    """A job's account mirror, read from the target if stored there and otherwise from the source.

    The mirror is bucketed by username so that later jobs avoid shuffling its wide rows.
    """

    def __init__(self, job: Job):
        self._inputs = job.inputs
        self._outputs = Tables(job.spark, job.target)
        self._table = job.table("account_mirror")
        self._rows: DataFrame | None = None

    @property
    def is_stored(self) -> bool:
        return self._table.exists

    @property
    def progress(self) -> dict[str, Any]:
        return self._table.progress

    @property
    def mapping(self) -> Mapping[str, str]:
        """The column-to-attribute mapping, committed with the mirror's progress metadata."""
        return (
            self.progress.get("mapping", ATTRIBUTES)
            if self.is_stored
            else self._inputs.mapping
        )

    @property
    def managers_resolved(self) -> bool:
        """Whether the last job left every account's manager consistent with its manager DN."""
        return self.progress.get("managers_resolved", False)

    def current(self) -> DataFrame:
        """Return the current mirror, including any metadata columns, which jobs must preserve."""
        if self._rows is None:
            is_stored = self.is_stored
            self._rows = (
                self._table.read(in_buckets=True) if is_stored else self._inputs.mirror
            )
        return self._rows

    def read(self) -> DataFrame:
        """Return the mirror without its metadata columns."""
        return drop_metadata_columns(self.current())

    def latest(self, column: str) -> date | None:
        """Return the maximum value of a date column from the Parquet footer statistics."""
        return get_max_value(self._home, "account_mirror", column)

    def store(self, df: DataFrame, **progress: Any) -> DataFrame:
        """Overwrite the mirror, requiring unique, non-null usernames and non-null counters."""
        buckets = self._buckets()
        return self._commit(buckets.arrange(df), buckets, progress)

    def apply(self, changes: DataFrame, **progress: Any) -> DataFrame:
        """Apply a change set and ``store`` the result. Each task merges and writes one bucket."""
        buckets = self._buckets()
        merged_df = apply_changes(
            buckets.arrange(self.current()), buckets.arrange(changes)
        )
        return self._commit(merged_df, buckets, progress)

    def apply_and_resolve(self, changes: DataFrame, **progress: Any) -> DataFrame:
        """``apply`` a materialized change set together with the resulting manager updates."""
        manager_updates = compute_manager_updates(
            self.current(), changes, self.managers_resolved
        )
        all_changes = changes.join(manager_updates, "username", "full")
        return self.apply(all_changes, managers_resolved=True, **progress)

    def _commit(
        self, df: DataFrame, buckets: BucketSpec, progress: Mapping[str, Any]
    ) -> DataFrame:
        self._rows = self._table.commit(
            df.selectExpr(*MIRROR_SCHEMA, *get_metadata_columns(df.columns)),
            progress={"mapping": self.mapping, "managers_resolved": False, **progress},
            check=lambda staged_df: require_constraints(
                staged_df, "username", ["counter"]
            ),
            buckets=buckets,
        )
        return self.read()

    def _buckets(self) -> BucketSpec:
        """Return the bucket spec, keeping the previous count unless more buckets are needed.

        Increasing the count costs one shuffle. The count is at least the number of shuffle
        partitions, because Spark would otherwise reshuffle the buckets to join them.
        """
        spark = self._inputs.spark
        previous_spec = self._table.buckets
        mirror_path = SharedPath(spark, self._home.location("account_mirror"))
        count = max(
            previous_spec.count if previous_spec else 1, get_shuffle_partitions(spark)
        )
        size_bytes = mirror_path.size() if mirror_path.exists() else 0
        while size_bytes > count * get_bucket_bytes(spark):
            count *= 2
        return BucketSpec("username", count)

    @property
    def _home(self) -> Tables:
        return self._outputs if self.is_stored else self._inputs
