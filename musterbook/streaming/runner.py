"""Run streaming queries, storing their checkpoints in the job's target directory."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from musterbook.plans.changelog import last_logged_version
from musterbook.plans.job import Job
from musterbook.settings import (
    SHUFFLE_PARTITIONS_CONF,
    get_shuffle_partitions,
    temporary_setting,
)
from musterbook.workspace import scratch_scope

_AQE_ENABLED_CONF = "spark.sql.adaptive.enabled"


class BatchId(NamedTuple):
    """A micro-batch's query ID and batch number. A new checkpoint gets a new query ID."""

    stream: str
    number: int


BatchHandler = Callable[[DataFrame, BatchId], None]


@dataclass(frozen=True)
class Pace:
    """Micro-batch size, trigger interval (e.g. ``"10 minutes"``) and version retention settings.

    Of the table versions written by the current run, the latest ``keep_versions`` are retained
    (all if None), along with any that an active changelog has not yet consumed.
    """

    files_per_batch: int | None = None
    every: str | None = None
    keep_versions: int | None = 12


class StreamJob(Job):
    """A job that reads some of its inputs as streams."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        source: str,
        target: str | None,
        pace: Pace | None,
    ):
        super().__init__(spark, source, target)
        self.name = name
        self._pace = pace or Pace()

    def stream(self, table_name: str) -> DataFrame:
        return self.inputs.stream(table_name, self._pace.files_per_batch)

    def for_each_batch(self, df: DataFrame, handler: BatchHandler) -> None:
        """Call ``handler`` with each micro-batch and its ID. The handler must be idempotent."""
        _await_termination(
            self._start(df.writeStream.foreachBatch(self._as_batch_job(handler)))
        )

    def for_each_total(
        self, agg_df: DataFrame, handler: BatchHandler, max_partitions: int
    ) -> None:
        """Call ``handler`` with the complete aggregation result after each micro-batch."""
        writer = agg_df.writeStream.outputMode("complete").foreachBatch(
            self._as_batch_job(handler)
        )
        num_partitions = min(get_shuffle_partitions(self.spark), max_partitions)
        # This setting fixes the number of state store partitions when the query first starts.
        with temporary_setting(
            self.spark, SHUFFLE_PARTITIONS_CONF, str(num_partitions)
        ):
            query = self._start(writer)
        _await_termination(query)

    def append(self, df: DataFrame, table_name: str) -> DataFrame:
        """Append a stream to a table with Spark's exactly-once file sink and return the table."""
        _await_termination(
            self._start(
                df.writeStream.format("parquet").option("path", self.path(table_name))
            )
        )
        return self.spark.read.schema(df.schema).parquet(self.path(table_name))

    def _as_batch_job(self, handler: BatchHandler) -> Callable[[DataFrame, int], None]:
        """Wrap ``handler`` to use the job's AQE setting and clean up after each micro-batch.

        Spark can disable AQE in the streaming session, but the handler runs batch queries that
        rely on it to split skewed partitions.
        """
        aqe_enabled = self.spark.conf.get(_AQE_ENABLED_CONF)

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with temporary_setting(
                batch_df.sparkSession, _AQE_ENABLED_CONF, aqe_enabled
            ), scratch_scope():
                handler(batch_df, BatchId(query_id, batch_number))
            self._release_old_versions()

        return process_batch

    def _release_old_versions(self) -> None:
        keep_versions = self._pace.keep_versions
        for table_name, versions in self.versions_made.items():
            if keep_versions is not None and len(versions) > keep_versions:
                table = self.table(table_name)
                min_required_version = (
                    last_logged_version(self) if table_name == "account_mirror" else 0
                )
                table.release_before(
                    min(
                        table.version - keep_versions + 1,
                        min_required_version or table.version,
                    )
                )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        interval = self._pace.every
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint_path = self.path(f"checkpoints/{self.name}")
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint_path)
            .start()
        )


def _await_termination(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()
