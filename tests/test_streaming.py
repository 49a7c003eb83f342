"""Tests for late-arriving data and failure recovery in the streaming jobs."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from musterbook import streaming
from musterbook.plans import sync
from musterbook.plans.changelog import log_mirror_changes
from musterbook.plans.job import Job
from musterbook.streaming.runner import StreamJob
from musterbook.streaming.tracker import STATE_PARTITIONS
from musterbook.workspace import materialize
from tests.support.failures import fail_on_nth_call
from tests.support.plans import noting_writes, collect_shuffle_metrics
from tests.support.rows import (
    make_account,
    append_to_table,
    entry,
    collect_tuples,
    write_tables,
)


def test_late_entry_fills_nulls_without_overwriting_newer_values(
    spark, tmp_path, target
):
    source = write_tables(
        tmp_path / "source",
        account_mirror=[
            make_account("ann", changed=date(2024, 3, 10), mobile="stored")
        ],
        directory_feed=[entry(1, "ann", "20240320000000.0Z", title="Lead")],
    )
    streaming.sync_stream(spark, source, target)
    late_entry = entry(
        2, "ann", "20240315000000.0Z", "514", title="Dev", department="Ops"
    )
    append_to_table(
        source,
        "directory_feed",
        [late_entry, entry(3, "ann", "20240309000000.0Z", mobile="too old")],
    )
    mirror_df = streaming.sync_stream(spark, source, target)
    assert collect_tuples(
        mirror_df, "title", "department", "mobile", "is_active", "changed"
    ) == [("Lead", "Ops", "stored", True, date(2024, 3, 20))]


def test_stream_processes_new_batches_after_checkpoint_loss(spark, tmp_path, target):
    source = write_tables(
        tmp_path / "source", directory_feed=[entry(1, "ann", title="Dev")]
    )
    streaming.sync_stream(spark, source, target)
    restored_dir = shutil.copytree(
        target, tmp_path / "restored", ignore=shutil.ignore_patterns("checkpoints")
    )
    append_to_table(source, "directory_feed", [entry(2, "ann", title="Lead")])
    assert collect_tuples(
        streaming.sync_stream(spark, source, str(restored_dir)), "title"
    ) == [("Lead",)]


def test_stream_preserves_batch_sync_updates_between_runs(spark, tmp_path, target):
    source = write_tables(
        tmp_path / "source",
        directory_feed=[entry(1, "ann", "20240310000000.0Z", title="Junior")],
        directory_snapshot=[
            entry(1, "ann", "20240320000000.0Z", title="Lead"),
            entry(2, "bob"),
        ],
    )
    streaming.sync_stream(spark, source, target)
    sync.sync_cycle_full(spark, source, target)
    append_to_table(
        source, "directory_feed", [entry(2, "ann", "20240315000000.0Z", title="Senior")]
    )
    titles = collect_tuples(
        streaming.sync_stream(spark, source, target), "username", "title"
    )
    assert dict(titles) == {"ann": "Lead", "bob": None}


def test_late_entry_corrects_stored_status_changes(spark, tmp_path, target):
    on_time_entries = [
        entry(1, "ann", "20240301000000.0Z"),
        entry(2, "ann", "20240305000000.0Z", "514"),
    ]
    source = write_tables(tmp_path / "source", directory_feed=on_time_entries)

    def run_and_collect_changes():
        return collect_tuples(
            streaming.stream_status_changes(spark, source, target),
            "seq",
            "previous_seq",
        )

    assert run_and_collect_changes() == [(2, 1)]
    append_to_table(
        source, "directory_feed", [entry(3, "ann", "20240303000000.0Z", "514")]
    )
    assert run_and_collect_changes() == [(3, 1)]


def corrupt_log(target, log_name):
    """Overwrite a log's Parquet files with invalid bytes so that any later read of them fails."""
    files = list(Path(target, log_name).rglob("*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"spoiled")


def test_on_time_status_entries_do_not_read_or_rewrite_old_partitions(
    spark, tmp_path, target
):
    old_entries = [
        entry(1, "ann", "20240301000000.0Z"),
        entry(2, "ann", "20240302000000.0Z", "514"),
    ]
    source = write_tables(tmp_path / "source", directory_feed=old_entries)
    streaming.stream_status_changes(spark, source, target)
    existing_files = set(Path(target, "status_changes").rglob("*.parquet"))
    corrupt_log(target, "status_log")
    for seq, (hour, control) in enumerate([("08", "512"), ("09", "514")], 3):
        append_to_table(
            source,
            "directory_feed",
            [entry(seq, "ann", f"20240303{hour}0000.0Z", control)],
        )
        changes_df = streaming.stream_status_changes(spark, source, target)
    assert sorted(collect_tuples(changes_df, "seq", "previous_seq")) == [
        (2, 1),
        (3, 2),
        (4, 3),
    ]
    changed_files = (
        set(Path(target, "status_changes").rglob("*.parquet")) ^ existing_files
    )
    assert {file.parent.name for file in changed_files} == {"period=2024-03-03"}


@pytest.mark.parametrize("finished_writes", [0, 1])
def test_correction_interrupted_between_writes_completes_on_retry(
    spark, tmp_path, target, finished_writes
):
    on_time_entries = [
        entry(1, "ann", "20240301000000.0Z"),
        entry(2, "ann", "20240305000000.0Z", "514"),
    ]
    source = write_tables(tmp_path / "source", directory_feed=on_time_entries)
    streaming.stream_status_changes(spark, source, target)
    append_to_table(
        source, "directory_feed", [entry(3, "ann", "20240303000000.0Z", "514")]
    )
    failing_append = fail_on_nth_call(
        "musterbook.sources.appends.DayLog.append", finished_writes + 1
    )
    with failing_append, pytest.raises(StreamingQueryException):
        streaming.stream_status_changes(spark, source, target)
    changes_df = streaming.stream_status_changes(spark, source, target)
    assert collect_tuples(changes_df, "seq", "previous_seq") == [(3, 1)]


def test_new_disable_event_does_not_read_records_from_unrelated_days(
    spark, tmp_path, target
):
    def make_record(day):
        created = datetime(2024, 3, day, 13)
        return {
            "id": day,
            "source_table": "jiraaction",
            "author": "ann",
            "created": created,
        }

    source = write_tables(
        tmp_path / "source", tracker_records=[make_record(4), make_record(7)]
    )
    streaming.stream_activity_after_disable(spark, source, target)
    corrupt_log(target, "record_log")
    append_to_table(source, "tracker_records", [make_record(5)])
    append_to_table(
        source, "directory_feed", [entry(1, "ann", "20240305120000.0Z", "514")]
    )
    assert collect_tuples(
        streaming.stream_activity_after_disable(spark, source, target), "id"
    ) == [(5,)]


def test_stream_expires_old_versions_unless_needed_by_changelog(
    spark, tmp_path, target
):
    source = write_tables(tmp_path / "source")
    stream_config = streaming.Pace(1, keep_versions=1)

    def sync_and_list_versions(*titles):
        for title in titles:
            append_to_table(
                source, "directory_feed", [entry(ord(title), "ann", title=title)]
            )
        streaming.sync_stream(spark, source, target, stream_config)
        mirror_table = Job(spark, source, target).table("account_mirror")
        return list(filter(mirror_table.holds, range(1, mirror_table.version + 1)))

    assert sync_and_list_versions("a") == [2]
    log_mirror_changes(spark, source, target)
    assert sync_and_list_versions("b", "c") == [2, 3, 4]
    title_changes_df = log_mirror_changes(spark, source, target).filter(
        "column_name = 'title'"
    )
    assert sorted(collect_tuples(title_changes_df, "version", "new_value")) == [
        (2, "a"),
        (3, "b"),
        (4, "c"),
    ]


def test_ingest_retry_after_quarantine_failure_writes_no_duplicates(
    spark, tmp_path, target
):
    source = write_tables(
        tmp_path / "source", directory_feed=[entry(1, "ann"), entry(2, "")]
    )
    failing_quarantine = fail_on_nth_call("musterbook.plans.job.rejected_entries")
    with failing_quarantine, pytest.raises(StreamingQueryException):
        streaming.stream_feed_ingest(spark, source, target)
    summary_df = streaming.stream_feed_ingest(spark, source, target)
    assert dict(collect_tuples(summary_df, "outcome", "entries")) == {
        "accepted": 1,
        "missing_key": 1,
    }
    assert Path(
        Job(spark, source, target).path("accepted_entries/export_day=2024-03-30")
    ).is_dir()


def test_ingest_shuffles_only_duplicated_entries(spark, configure, tmp_path, target):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    entries = [entry(seq, f"user{seq}") for seq in range(200)]
    source = write_tables(
        tmp_path / "source", directory_feed=[*entries[:100], entries[7]]
    )
    append_to_table(source, "directory_feed", [*entries[100:], entries[8]])

    def run_as_single_batch(job, _, process_batch):
        process_batch(job.inputs.feed, None)

    with patch.object(
        StreamJob, "for_each_batch", run_as_single_batch
    ), noting_writes() as written_dfs:
        summary_df = streaming.stream_feed_ingest(spark, source, target)
    assert collect_tuples(summary_df, "entries", "accounts") == [(200, 200)]
    shuffles = [
        shuffle for df in written_dfs for shuffle in collect_shuffle_metrics(df)
    ]
    assert 0 < sum(count for columns, count in shuffles if len(columns) > 2) < 10


@pytest.mark.parametrize("key_hashes", [2, 1 << 20])
def test_ingest_deduplicates_null_repeated_and_late_sequence_numbers(
    spark, tmp_path, target, key_hashes
):
    yesterday = datetime(2024, 3, 29)
    first_batch = [
        entry(1, "ann"),
        entry(2, "bob"),
        entry(2, "bob", exported=yesterday),
        entry(3, ""),
    ]
    first_batch += [
        entry(None, "cy"),
        entry(None, "cy", exported=yesterday),
        entry(3, "dee"),
    ]
    source = write_tables(tmp_path / "source", directory_feed=first_batch)
    with patch("musterbook.sources.appends._KEY_HASHES", key_hashes):
        streaming.stream_feed_ingest(spark, source, target)
        append_to_table(
            source, "directory_feed", [entry(1, "ann"), entry(4, "eve"), entry(3, "")]
        )
        append_to_table(source, "directory_feed", [])
        streaming.stream_feed_ingest(
            spark, source, target, streaming.Pace(files_per_batch=1)
        )
    job = Job(spark, source, target)
    accepted_df = spark.read.parquet(job.path("accepted_entries")).orderBy("username")
    expected = [(1, "ann"), (2, "bob"), (None, "cy"), (3, "dee"), (4, "eve")]
    assert collect_tuples(accepted_df, "seq", "username") == expected
    assert collect_tuples(job.quarantine_table("directory_feed").read(), "seq") == [
        (3,)
    ]


def test_ingest_retry_after_partial_write_appends_remaining_entries_once(
    spark, tmp_path, target
):
    feed = [entry(1, "ann"), entry(1, "ann"), entry(2, "bob")]
    source = write_tables(tmp_path / "source", directory_feed=feed)
    failing_write = fail_on_nth_call("musterbook.streaming.feed.valid_entries", 2)
    with failing_write, pytest.raises(StreamingQueryException):
        streaming.stream_feed_ingest(spark, source, target)
    summary_df = streaming.stream_feed_ingest(spark, source, target)
    assert collect_tuples(summary_df, "outcome", "entries", "accounts") == [
        ("accepted", 2, 2)
    ]


def test_late_disable_event_matches_activity_up_to_one_day_after_inclusive(
    spark, tmp_path, target
):
    locked_at = datetime(2024, 2, 29, 12)
    microsecond = timedelta(microseconds=1)
    day = timedelta(days=1)
    timestamps = [
        locked_at,
        locked_at + microsecond,
        locked_at + day,
        locked_at + day + microsecond,
    ]
    records = [
        {
            "id": record_id,
            "source_table": "jiraaction",
            "author": "ann",
            "created": created,
        }
        for record_id, created in enumerate(timestamps)
    ]
    source = write_tables(tmp_path / "source", tracker_records=records)
    assert streaming.stream_activity_after_disable(spark, source, target).isEmpty()
    append_to_table(
        source, "directory_feed", [entry(1, "ann", "20240229120000.0Z", "514")]
    )
    activity_df = streaming.stream_activity_after_disable(spark, source, target)
    assert sorted(collect_tuples(activity_df, "id", "locked_at")) == [
        (1, locked_at),
        (2, locked_at),
    ]


def test_metrics_state_partition_count_is_independent_of_shuffle_partitions(
    spark, configure, empty_dir, target
):
    configure({"spark.sql.shuffle.partitions": "5000"})
    assert streaming.stream_tracker_metrics(spark, empty_dir, target).count() == 8
    partitions = Path(target).glob("checkpoints/*/state/0/[0-9]*")
    assert len(list(partitions)) == STATE_PARTITIONS
    assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"


def test_long_running_stream_processes_new_files_until_stopped(spark, tmp_path, target):
    source = write_tables(tmp_path / "source")
    stream_config = streaming.Pace(every="100 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streaming.stream_tracker_metrics, spark, source, target, stream_config
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_to_table(
                source, "tracker_records", [{"id": 1, "source_table": "portalpage"}]
            )
            query.processAllAvailable()
        finally:
            query.stop()
    assert dict(collect_tuples(future.result()))["dashboards"] == 1


def test_micro_batch_enables_aqe_and_cleans_up_scratch_files(spark, empty_dir, target):
    job = StreamJob(spark, "probe", empty_dir, target, None)
    observed = {}

    def inspect_batch(batch_df, _):
        observed["adaptive"] = batch_df.sparkSession.conf.get(
            "spark.sql.adaptive.enabled"
        )
        observed["files"] = materialize(spark.range(1)).inputFiles()

    job.for_each_batch(job.stream("directory_feed"), inspect_batch)
    assert observed["adaptive"] == "true"
    assert observed["files"]
    assert not any(
        Path(uri.removeprefix("file:")).exists() for uri in observed["files"]
    )
