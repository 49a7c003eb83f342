"""Materialize intermediate results in the cluster's shared directory.

A DataFrame that is read several times, or that feeds the next iteration of a loop, is written as
Parquet under ``spark.checkpoint.dir``. This truncates its lineage, makes it resilient to executor
loss and gives the optimizer accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from musterbook.settings import CHECKPOINT_DIR_CONF
from musterbook.sources.buckets import BucketSpec
from musterbook.sources.files import SharedPath


class _Scope(NamedTuple):
    steps: list[SharedPath]
    outer: "_Scope | None"


_scope: ContextVar[_Scope | None] = ContextVar("scratch_scope", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, SharedPath] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It may be left unset only in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="musterbook-")
    SharedPath(spark, f"file://{temp_dir}").remove_at_exit()
    context.setCheckpointDir(f"file://{temp_dir}")
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/musterbook/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame,
    *partition_cols: str,
    then: Iterable[DataFrame] = (),
    **options: str,
) -> DataFrame:
    """Write ``rows`` to the shared directory and return a DataFrame that reads them back.

    The files are kept until ``release`` is called, or the enclosing ``scratch_scope`` or the
    application ends. Filters on ``partition_cols`` benefit from partition pruning. DataFrames in
    ``then`` are computed and appended sequentially. ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = SharedPath(spark, new_scratch_path(spark, "step"))
    try:
        rows.write.options(**options).parquet(
            path.uri, partitionBy=partition_cols or None
        )
        for batch in then:
            batch.write.options(**options).parquet(
                path.uri, "append", partition_cols or None
            )
    finally:
        _register_cleanup(_scope.get(), path)
    materialized = spark.read.schema(rows.schema).parquet(path.uri)
    _materialized_paths[materialized] = path
    return materialized


def materialize_bucketed(bucket_spec: BucketSpec, rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` with bucketing, so repeated joins do not have to shuffle them."""
    spark = rows.sparkSession
    path = SharedPath(spark, new_scratch_path(spark, "step"))
    try:
        bucket_spec.write(bucket_spec.arrange(rows), path)
    finally:
        _register_cleanup(_scope.get(), path)
    materialized = bucket_spec.read(spark, rows.schema, path)
    _materialized_paths[materialized] = path
    return materialized


def release(*dfs: DataFrame | None) -> None:
    """Delete the files backing materialized DataFrames that will not be read again.

    Arguments that are not materialized DataFrames are ignored.
    """
    for df in dfs:
        if df in _materialized_paths:
            _materialized_paths.pop(df).remove()


def materialize_with_counts(
    rows: DataFrame, **conditions: str
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``rows`` and count the stored rows that match each named condition."""
    materialized = materialize(rows)
    count_exprs = (
        f"count_if({condition}) AS {name}" for name, condition in conditions.items()
    )
    return materialized, materialized.selectExpr(*count_exprs).first().asDict()


def detach_from_scope(df: DataFrame) -> DataFrame:
    """Let a materialized DataFrame outlive the ``scratch_scope`` in which it was created."""
    scope = _scope.get()
    path = _materialized_paths[df]
    scope.steps.remove(path)
    _register_cleanup(scope.outer, path)
    return df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete results materialized inside the block on exit. Required for long-running jobs."""
    scope = _Scope([], _scope.get())
    token = _scope.set(scope)
    try:
        yield
    finally:
        _scope.reset(token)
        for path in scope.steps:
            path.remove()


def _register_cleanup(scope: _Scope | None, path: SharedPath) -> None:
    if scope:
        scope.steps.append(path)
    else:
        path.remove_at_exit()
