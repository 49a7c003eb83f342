"""Occasional maintenance jobs that remap or repair the mirror outside the regular sync."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from musterbook.directory import repairs
from musterbook.directory.managers import resolve_managers
from musterbook.directory.mirror import require_non_empty_snapshot
from musterbook.functions.entries import override_mapping
from musterbook.plans.job import Job, MirrorStore
from musterbook.workspace import materialize, scratch_scope

# Mapping for directories that use standard rather than extension attributes for these columns.
STANDARD_ATTRIBUTES = {"region": "st", "office": "streetAddress", "info": "description"}


@scratch_scope()
def mirror_remap(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    mapping: Mapping[str, str] = STANDARD_ATTRIBUTES,
) -> DataFrame:
    """Remap text columns to other attributes and backfill them from the snapshot and feed.

    The mapping is committed with the mirror, so later syncs, streams and previews use it.
    """
    job = Job(spark, source, target)
    store = MirrorStore(job)
    merged_mapping = override_mapping(store.mapping, mapping)
    snapshot = job.inputs.snapshot
    feed = job.inputs.feed
    with job.quarantining("directory_snapshot", snapshot):
        job.quarantine("directory_feed", feed)
    backfilled_df = repairs.backfill(store.current(), [snapshot, feed], mapping)
    return store.store(backfilled_df, mapping=merged_mapping)


@scratch_scope()
def mirror_repair(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Restore accounts found in the snapshot, fill null deletion flags and clear dropped values.

    Managers are then resolved again. Live accounts are never deleted, and attribute values present
    in the snapshot are not applied.
    """
    job = Job(spark, source, target)
    store = MirrorStore(job)
    snapshot = job.inputs.snapshot
    require_non_empty_snapshot(snapshot)
    with job.quarantining("directory_snapshot", snapshot):
        reconciled_df = repairs.reconcile_deletions(store.current(), snapshot)
        repaired_df = materialize(
            repairs.clear_dropped_values(reconciled_df, snapshot, store.mapping)
        )
    return store.store(resolve_managers(repaired_df))
