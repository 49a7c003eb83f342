"""Upsert directory exports into the mirror as they arrive, even if they are out of order.

A late entry must not overwrite values from a newer one, but must fill in those the newer one lacks.
Each row therefore tracks which entry last wrote each column in the ``_applied`` metadata column.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from musterbook.directory.entries import valid_entries
from musterbook.functions.entries import ATTRIBUTES, ENTRY_ORDER, synced_columns
from musterbook.functions.sql import exprs
from musterbook.plans.job import Job, MirrorStore
from musterbook.streaming.runner import BatchId, Pace, StreamJob
from musterbook.workspace import materialize

# since: the account's change date before the stream first processed it.
# counter: the row's counter when this metadata was written.
# entries: the few entries whose values are still current.
# writers: for each synced column, the index in entries of its last writer.
_APPLIED_TYPE = """STRUCT<
    since: DATE,
    counter: BIGINT,
    entries: ARRAY<STRUCT<when_changed: STRING, seq: BIGINT>>,
    writers: ARRAY<TINYINT>>"""


def sync_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Sync the mirror from the feed. Deletions need a full snapshot, so they require a batch sync."""
    job = StreamJob(spark, "sync_stream", source, target, pace)
    job.for_each_batch(job.stream("directory_feed"), partial(apply_batch, job))
    return MirrorStore(job).read()


def apply_batch(job: Job, entries: DataFrame, batch: BatchId) -> None:
    """Upsert a micro-batch into the mirror and resolve managers. Skip batches already applied."""
    store = MirrorStore(job)
    progress_key = f"stream {batch.stream}"
    if batch.number <= store.progress.get(progress_key, -1):
        return
    with job.quarantining("directory_feed", entries):
        changes_df = materialize(
            build_order_independent_changes(store.current(), entries, store.mapping)
        )
    store.apply_and_resolve(changes_df, **{progress_key: batch.number})


def build_order_independent_changes(
    mirror_df: DataFrame, entries: DataFrame, mapping: Mapping[str, str] = ATTRIBUTES
) -> DataFrame:
    """Build a change set whose result, apart from ``counter``, is independent of batching and order.

    Entries older than the change date an account had when the stream first saw it are skipped.
    """
    if "_applied" not in mirror_df.columns:
        mirror_df = mirror_df.selectExpr(
            "*", f"CAST(NULL AS {_APPLIED_TYPE}) AS _applied"
        )
    columns = synced_columns(mapping)
    incoming_df = _get_latest_values(valid_entries(entries, mapping), columns)
    changes_df = _keep_newer(
        incoming_df.join(_get_stream_state(mirror_df), "username", "left"), columns
    )
    return changes_df.selectExpr("*", "1L AS sightings")


def _get_stream_state(mirror_df: DataFrame) -> DataFrame:
    """Return each row's stream state, resetting it if a batch sync has incremented the counter."""
    is_current_expr = "_applied.counter = counter"
    writers_expr = "transform(_applied.writers, at -> _applied.entries[at])"
    return mirror_df.selectExpr(
        "username",
        "counter",
        f"if({is_current_expr}, _applied.since, changed) AS since",
        f"if({is_current_expr}, {writers_expr}, NULL) AS writers",
    )


def _get_latest_values(valid_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the batch's latest non-null ``value`` per account and column, with its entry's sort key.

    Dated and undated entries are aggregated separately, since only dated ones can be stale.
    """
    sort_columns = ", ".join(ENTRY_ORDER)
    latest_exprs = (
        f"max(struct({sort_columns}, changed AS day, {name} AS value)) FILTER (WHERE {name} IS NOT NULL)"
        f" AS {name}"
        for name in columns
    )
    latest_df = valid_df.groupBy(
        *exprs("username", "changed IS NULL AS is_undated")
    ).agg(*exprs(*latest_exprs))
    values_expr = f"first(struct({', '.join(columns)}))"
    return latest_df.groupBy("username").agg(
        *exprs(
            f"{values_expr} FILTER (WHERE NOT is_undated) AS dated",
            f"{values_expr} FILTER (WHERE is_undated) AS undated",
        )
    )


def _keep_newer(incoming_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep incoming values newer than their column's last write and rebuild ``_applied``."""
    candidate_exprs = (
        f"coalesce(if(dated.{name}.day < since, NULL, dated.{name}), undated.{name}) AS {name}"
        for name in columns
    )
    incoming_df = incoming_df.selectExpr(
        "username", "since", "counter", "writers", *candidate_exprs
    )
    incoming_df = incoming_df.filter("is_active IS NOT NULL")
    value_exprs, writer_exprs = [], []
    for index, name in enumerate(columns):
        sort_key = f"if({name} IS NULL, NULL, struct({name}.when_changed, {name}.seq))"
        value_exprs.append(
            f"if({sort_key} <= get(writers, {index}), NULL, {name}.value) AS {name}"
        )
        writer_exprs.append(f"greatest({sort_key}, get(writers, {index}))")
    applied_expr = """struct(
        since,
        coalesce(counter + 1, 0) AS counter,
        entries,
        transform(writers, writer -> tinyint(array_position(entries, writer) - 1)) AS writers)"""
    return (
        incoming_df.selectExpr(
            "username",
            "since",
            "counter",
            *value_exprs,
            f"array({', '.join(writer_exprs)}) AS writers",
        )
        .selectExpr("*", "array_distinct(array_compact(writers)) AS entries")
        .selectExpr("username", *columns, f"{applied_expr} AS _applied")
    )
