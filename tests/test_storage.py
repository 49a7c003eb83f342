"""Tests for versioned tables, append-only tables and the shared scratch directory."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from musterbook.sources.appends import AppendTable, DayLog
from musterbook.sources.versions import ConcurrentWriteError, VersionedTable
from musterbook.workspace import (
    detach_from_scope,
    materialize,
    release,
    scratch_scope,
    get_shared_dir,
)
from tests.support.rows import collect_tuples


def test_reads_latest_version_and_progress_of_all_jobs(spark, target):
    assert not VersionedTable(spark, target).exists
    for version in range(1, 7):
        df = spark.range(0, version, 1, 1)
        VersionedTable(spark, target).commit(
            df, progress={f"job{version % 2}": version}
        )
        assert VersionedTable(spark, target).version == version
    table = VersionedTable(spark, target)
    assert (table.read().count(), table.progress) == (6, {"job0": 6, "job1": 5})


def test_failed_write_preserves_previous_version(spark, target):
    VersionedTable(spark, target).commit(spark.range(1))
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('disk full'), id) AS id"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="disk full"):
        VersionedTable(spark, target).commit(failing_df)
    assert collect_tuples(VersionedTable(spark, target).read()) == [(0,)]


def test_stale_writer_raises_concurrent_write_error(spark, target):
    stale_writer = VersionedTable(spark, target)
    VersionedTable(spark, target).commit(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.commit(spark.range(2))
    assert VersionedTable(spark, target).read().count() == 1


@pytest.mark.parametrize("period", [None, "day"])
def test_append_deduplicates_composite_keys_containing_nulls(spark, target, period):
    table = AppendTable(
        spark, target, {"id": "int", "tag": "string", "day": "date"}, period
    )
    rows = [
        (1, None, date(2024, 1, 1)),
        (1, "a", date(2024, 1, 1)),
        (2, None, date(2024, 1, 2)),
    ]
    assert table.read().isEmpty()
    for batch in (rows[:1] * 2, rows, []):
        table.append_new(
            spark.createDataFrame(batch, "id int, tag string, day date"), ["id", "tag"]
        )
    assert sorted(collect_tuples(table.read()), key=str) == sorted(rows, key=str)


def test_append_does_not_commit_temporary_files_from_aborted_write(spark, target):
    df = spark.range(3)
    df.write.parquet(f"{target}/_temporary/0/task_20240330_0001_m_000000")
    table = AppendTable(spark, target, {"id": "bigint"})
    table.append_new(df, ["id"])
    assert sorted(collect_tuples(table.read())) == [(0,), (1,), (2,)]


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(
        Path(uri.removeprefix("file:")).is_relative_to(shared_dir) for uri in files
    )


def test_shared_dir_must_be_configured_on_cluster():
    cluster_spark = Mock()
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_spark)


def test_scratch_files_are_deleted_on_release_or_scope_exit_unless_detached(
    spark, target
):
    def get_data_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).parent

    spark.range(1).write.parquet(target)
    with scratch_scope():
        with scratch_scope():
            inner_df = materialize(spark.range(1))
            detached_df = detach_from_scope(materialize(spark.range(1)))
        released_df = materialize(detached_df)
        release(released_df, spark.read.parquet(target))
        assert [
            get_data_dir(df).exists() for df in (inner_df, detached_df, released_df)
        ] == [False, True, False]
    assert not get_data_dir(detached_df).exists()
    assert Path(target).exists()


def test_day_log_partitions_recent_days_individually_and_reads_older_days(
    spark, target
):
    log = DayLog(spark, target, {"day": "date"}, "day")
    log.append(spark.range(60).selectExpr("DATE '2024-01-01' + int(id) AS day"))
    assert len(list(Path(target).glob("period=*"))) == 36
    requested_days = [date(2024, 1, 2), date(2024, 1, 31)]
    assert (
        sorted(day for (day,) in log.read(requested_days).collect()) == requested_days
    )
    assert (log.read_from(date(2024, 1, 11)).count(), log.read([]).count()) == (50, 0)
