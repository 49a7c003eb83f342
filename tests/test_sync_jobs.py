"""Tests for batch job outputs, failure recovery and idempotency."""

from datetime import date, datetime
from pathlib import Path

import pytest

from musterbook import streaming
from musterbook.directory import queries as directory
from musterbook.directory.changes import directory_changes
from musterbook.directory.entries import latest_entries
from musterbook.directory.managers import resolve_managers
from musterbook.directory.mirror import (
    EmptySnapshotError,
    TruncatedSnapshotError,
    require_coverage,
    upsert_accounts,
)
from musterbook.operators.constraints import ConstraintError
from musterbook.plans import feed, stats, sync, upkeep
from musterbook.plans.changelog import log_mirror_changes
from musterbook.plans.job import Job
from musterbook.plans.landing import land_changes
from musterbook.schemas import FEED_SCHEMA, MIRROR_SCHEMA
from musterbook.sources.tables import Tables
from tests.support.failures import InjectedFailure, fail_on_nth_call
from tests.support.rows import (
    AS_OF,
    make_account,
    collect_by_key,
    append_to_table,
    entry,
    make_df,
    collect_tuples,
    write_tables,
)


@pytest.fixture
def source(tmp_path):
    return write_tables(
        tmp_path / "source",
        account_mirror=[
            make_account("ann", manager="old", changed=date(2024, 3, 25)),
            make_account("leaver", distinguishedname="CN=leaver"),
        ],
        directory_feed=[
            entry(1, "ann", manager="CN=leaver"),
            *[entry(2, "bob", control="x")] * 2,
        ],
        directory_snapshot=[
            entry(1, "ann", "20200101000000.0Z", title="Lead"),
            entry(2, ""),
        ],
        daily_stats=[
            {"stat_date": date(2024, 3, 29), "issues": 5},
            {"stat_date": AS_OF, "issues": 9},
        ],
        tracker_issues=[{"id": 1}],
    )


def get_account_counter(mirror_df, username):
    return collect_by_key(mirror_df)[username].counter


@pytest.mark.parametrize("missing", ["source", "target", "as_of", "mode"])
def test_sync_rejects_missing_settings(spark, source, target, missing):
    settings = {
        "source": source,
        "target": target,
        "as_of": AS_OF,
        "mode": "full",
        missing: None,
    }
    with pytest.raises(ValueError, match=f"missing sync settings: {missing}"):
        sync.run_sync(spark, **settings)


def test_sync_is_idempotent_and_processes_new_exports(spark, source, target):
    job = Job(spark, source, target)
    first_result = collect_by_key(sync.sync_cycle(spark, source, target))
    assert (
        first_result["leaver"].deleted
        == first_result["leaver"].gravatar_check_date
        == AS_OF
    )
    assert (first_result["ann"].manager, first_result["ann"].counter) == ("old", 1)
    assert dict(
        collect_tuples(job.table("daily_stats").read(), "stat_date", "issues")
    ) == {
        date(2024, 3, 29): 5,
        AS_OF: 1,
    }

    assert collect_by_key(sync.sync_cycle(spark, source, target)) == first_result
    append_to_table(source, "directory_feed", [entry(3, "ann")])
    assert get_account_counter(sync.sync_cycle(spark, source, target), "ann") == 2

    (rejected_row,) = job.quarantine_table("directory_feed").read().collect()
    assert (rejected_row.attrs["userAccountControl"], rejected_row.reject_reason) == (
        "x",
        "bad_control",
    )


def test_same_day_sync_uses_new_snapshot_without_repeating_upsert(spark, source):
    sync.sync_cycle(spark, source, source)
    snapshot_df = make_df(spark, "directory_snapshot", [entry(1, "someone else")])
    Job(spark, source, source).table("directory_snapshot").commit(snapshot_df)
    ann = collect_by_key(sync.sync_cycle(spark, source, source))["ann"]
    assert (ann.is_deleted, ann.counter) == (True, 1)


def test_corrected_snapshot_with_same_sequence_numbers_is_applied_once(spark, source):
    sync.sync_cycle_full(spark, source, source)
    corrected_entries = [
        entry(1, "ann", "20200101000000.0Z", title="Chief"),
        entry(2, ""),
    ]
    snapshot_df = make_df(spark, "directory_snapshot", corrected_entries)
    Job(spark, source, source).table("directory_snapshot").commit(snapshot_df)
    for _ in range(2):
        ann = collect_by_key(sync.sync_cycle_full(spark, source, source))["ann"]
        assert (ann.title, ann.counter) == ("Chief", 2)


def test_partitioned_feed_is_pruned_by_watermark_and_matches_unpartitioned_result(
    spark, tmp_path
):
    existing_accounts = [make_account("ann", changed=date(2024, 3, 25))]
    entries = [
        entry(day, f"day {day}", f"202403{day}000000.0Z") for day in (23, 24, 25, 26)
    ]
    entries += [
        entry(1, "ann", "20240301000000.0Z", control="x"),
        entry(2, "ann", None),
    ]
    unpartitioned_dir = write_tables(
        tmp_path / "flat", account_mirror=existing_accounts, directory_feed=entries
    )
    partitioned_dir = str(tmp_path / "landed")
    append_to_table(partitioned_dir, "account_mirror", existing_accounts)
    land_changes(
        spark,
        f"{unpartitioned_dir}/directory_feed.parquet",
        "parquet",
        partitioned_dir,
        datetime(2024, 3, 30),
    )

    files = Tables(spark, partitioned_dir).feed_from(date(2024, 3, 25)).inputFiles()
    days = {Path(file).parent.name.removeprefix("change_day=") for file in files}
    assert days == {"2024-03-25", "2024-03-26", "none"}
    expected = collect_by_key(
        sync.upsert_accounts(spark, unpartitioned_dir, unpartitioned_dir)
    )
    for _ in range(2):
        assert (
            collect_by_key(
                sync.upsert_accounts(spark, partitioned_dir, partitioned_dir)
            )
            == expected
        )
    quarantine = Job(spark, partitioned_dir, partitioned_dir).quarantine_table(
        "directory_feed"
    )
    assert collect_tuples(quarantine.read(), "seq") == [(1,)]


def test_new_mapping_is_backfilled_and_used_by_later_syncs(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        account_mirror=[
            make_account("ann", vp="old", office="kept", changed=date(2024, 3, 25))
        ],
        directory_snapshot=[
            entry(1, "ann", None, boss=""),
            entry(2, "ann", control="x", room="B"),
        ],
        directory_feed=[entry(1, "ann", boss="newer", note="first"), entry(2, "ann")],
    )
    streaming.sync_stream(spark, data_dir, data_dir)
    with pytest.raises(ValueError, match="mapped to counter, desk"):
        upkeep.mirror_remap(
            spark, data_dir, data_dir, {"desk": "room", "counter": "room"}
        )
    mapping = {"vp": "boss", "office": "room", "info": "note"}
    remapped_df = upkeep.mirror_remap(spark, data_dir, data_dir, mapping)
    assert collect_tuples(remapped_df, *mapping, "counter") == [
        ("", "kept", "first", 1)
    ]

    append_to_table(
        data_dir,
        "directory_feed",
        [entry(3, "ann", note="second", extensionAttribute3="no")],
    )
    assert collect_tuples(directory.sync_preview(spark, data_dir), "column_name") == [
        ("info",)
    ]
    streamed_df = streaming.sync_stream(spark, data_dir, data_dir)
    assert collect_tuples(streamed_df, *mapping) == [("", "kept", "second")]
    append_to_table(data_dir, "directory_feed", [entry(4, "ann", room="C")])
    assert collect_tuples(
        sync.upsert_accounts(spark, data_dir, data_dir), *mapping
    ) == [("", "C", "second")]


def test_repair_fixes_deletion_flags_and_stale_values_without_applying_updates(
    spark, tmp_path
):
    deleted_date = date(2024, 1, 1)
    data_dir = write_tables(
        tmp_path,
        account_mirror=[
            make_account(
                "back",
                is_deleted=True,
                deleted=deleted_date,
                distinguishedname="CN=back",
                title="Dev",
            ),
            make_account("unknown", is_deleted=None, deleted=deleted_date),
            make_account("unlisted", managerdn="CN=back", title="Dev"),
            make_account(
                "moved", managerdn="CN=back", manager="back", title="Dev", mail="old"
            ),
            make_account("", is_deleted=None),
        ],
        directory_snapshot=[
            entry(1, "back", control="x"),
            entry(2, "moved", title="Lead"),
        ],
    )
    columns = ("username", "is_deleted", "deleted", "manager", "title", "mail")
    for _ in range(2):
        assert set(
            collect_tuples(upkeep.mirror_repair(spark, data_dir, data_dir), *columns)
        ) == {
            ("back", False, None, None, "Dev", None),
            ("unknown", True, deleted_date, None, None, None),
            ("unlisted", False, None, "back", "Dev", None),
            ("moved", False, None, None, "Dev", None),
            ("", None, None, None, None, None),
        }


def test_sync_failure_before_commit_leaves_mirror_unchanged_and_can_be_retried(
    spark, source, target
):
    before = collect_by_key(sync.upsert_accounts(spark, source, target))
    with fail_on_nth_call("musterbook.plans.job.require_constraints"), pytest.raises(
        InjectedFailure
    ):
        sync.sync_cycle_full(spark, source, target)
    assert collect_by_key(Tables(spark, target).mirror) == before
    ann = collect_by_key(sync.sync_cycle_full(spark, source, target))["ann"]
    assert (ann.title, ann.changed, ann.counter) == ("Lead", date(2020, 1, 1), 2)


def test_upsert_remains_idempotent_after_other_jobs(spark, source, target):
    sync.upsert_accounts(spark, source, target)
    sync.soft_delete_accounts(spark, source, target)
    rerun_result = collect_by_key(sync.upsert_accounts(spark, source, target))
    assert (rerun_result["ann"].counter, rerun_result["leaver"].is_deleted) == (1, True)


def test_sync_rejects_empty_snapshot_without_writing(spark, tmp_path):
    source = write_tables(tmp_path / "source", account_mirror=[make_account("ann")])
    with pytest.raises(EmptySnapshotError):
        sync.sync_cycle(spark, source, str(tmp_path / "target"))
    assert not (tmp_path / "target").exists()


def test_sync_rejects_snapshot_missing_too_many_accounts(spark, source, target):
    with pytest.raises(TruncatedSnapshotError, match="lacks 1 of 2"):
        sync.run_sync(
            spark,
            source=source,
            target=target,
            as_of=AS_OF,
            mode="full",
            max_missing=0.4,
        )
    assert not Path(target).exists()
    inputs = Tables(spark, source)
    require_coverage(inputs.mirror, inputs.snapshot, max_missing=0.5)


@pytest.mark.parametrize(
    ("broken", "rule"),
    [
        (make_account("ann"), "duplicate_key"),
        (make_account(None), "null_username"),
        (make_account("bob", counter=None), "null_counter"),
    ],
)
def test_mirror_violating_constraints_is_not_written(
    spark, tmp_path, target, broken, rule
):
    source = write_tables(
        tmp_path / "source", account_mirror=[make_account("ann"), broken]
    )
    with pytest.raises(ConstraintError, match=rule):
        sync.resolve_managers(spark, source, target)
    assert not list(Path(target).rglob("*.parquet"))


def test_initial_load_can_be_retried_and_does_not_overwrite_existing_mirror(
    spark, source, target
):
    with fail_on_nth_call("musterbook.plans.job.require_constraints"), pytest.raises(
        InjectedFailure
    ):
        sync.mirror_initial_load(spark, source, target)
    loaded_df = sync.mirror_initial_load(spark, source, target)
    assert loaded_df.dtypes == list(MIRROR_SCHEMA.items())
    assert collect_tuples(loaded_df, "username", "is_deleted", "counter") == [
        ("ann", False, 0)
    ]
    sync.upsert_accounts(spark, source, target)
    assert (
        get_account_counter(sync.mirror_initial_load(spark, source, target), "ann") == 1
    )
    assert "leaver" in collect_by_key(sync.mirror_initial_load(spark, source, source))


def test_avatar_check_runs_once_per_day(spark, source, target):
    def run_and_get_version(day):
        sync.avatar_check(spark, source, target, day)
        return Job(spark, source, target).table("account_mirror").version

    assert [run_and_get_version(day) for day in (AS_OF, AS_OF, date(2024, 3, 31))] == [
        1,
        1,
        2,
    ]


def test_daily_stats_preserve_all_metrics_from_earlier_runs(spark, source):
    stats.daily_stats_refresh(spark, source, source)
    append_to_table(source, "tracker_issues", [{"id": 2}])
    stats.daily_stats_refresh(spark, source, source, date(2024, 3, 31))
    assert sorted(
        collect_tuples(
            Tables(spark, source).daily_stats, "stat_date", "issues", "roles"
        )
    ) == [
        (date(2024, 3, 29), 5, None),
        (AS_OF, 1, 0),
        (date(2024, 3, 31), 2, 0),
    ]


def test_changelog_records_each_version_exactly_once_after_failure(spark, source):
    sync.soft_delete_accounts(spark, source, source)
    with fail_on_nth_call("musterbook.plans.changelog._note_logged"), pytest.raises(
        InjectedFailure
    ):
        log_mirror_changes(spark, source, source)
    sync.upsert_accounts(spark, source, source)
    assert sorted(collect_tuples(log_mirror_changes(spark, source, source))) == [
        ("ann", "update", "changed", "2024-03-25", "2024-03-26", 2),
        ("ann", "update", "managerdn", None, "CN=leaver", 2),
        ("ann", "update", "useraccountcontrol", None, "512", 2),
        ("leaver", "update", "deleted", None, "2024-03-30", 1),
        ("leaver", "update", "is_deleted", "false", "true", 1),
    ]


def test_feed_jobs_write_output_tables(spark, source, target):
    for run_job in (
        feed.normalize_accounts,
        feed.feed_compaction,
        feed.account_history,
    ):
        run_job(spark, source, target)
    job = Job(spark, source, target)
    assert job.table("compacted_feed").read().dtypes == list(FEED_SCHEMA.items())
    for table_name in ("accounts", "compacted_feed", "account_history"):
        assert collect_tuples(job.table(table_name).read(), "seq") == [(1,)]
    assert collect_tuples(job.quarantine_table("directory_feed").read(), "seq") == [
        (2,)
    ]
