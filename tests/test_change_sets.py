"""Tests for the bucketed account mirror and the jobs that process changes incrementally."""

import random
import re
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from musterbook.avatars.fingerprints import picture_verdicts
from musterbook.avatars.flags import update_avatar_flags
from musterbook.directory.managers import compute_manager_updates, resolve_managers
from musterbook.directory.mirror import apply_changes
from musterbook.plans import sync, upkeep
from musterbook.plans.job import Job, MirrorStore
from musterbook.registry import REPORTS
from musterbook.settings import BUCKET_BYTES_CONF
from musterbook.sources.tables import Tables
from musterbook.streaming import sync_stream
from musterbook.workspace import materialize
from tests.support.awkward import PLACEHOLDER_URL, make_avatar_url
from tests.support.plans import noting_writes, find_plan_operators, physical_plan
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

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_apply_changes_upserts_non_null_values_and_increments_counter(spark):
    existing_accounts = [
        make_account("ann", title="Dev", counter=3),
        make_account("bob", title="Ops", is_deleted=None),
    ]
    changes_df = spark.createDataFrame(
        [("ann", "", None, 2), ("bob", None, "ann", None), ("new", "Lead", None, 1)],
        "username string, title string, manager string, sightings bigint",
    )
    merged_df = apply_changes(
        make_df(spark, "account_mirror", [*existing_accounts, make_account("cy")]),
        changes_df,
    )
    assert sorted(
        collect_tuples(
            merged_df, "username", "title", "manager", "is_deleted", "counter"
        )
    ) == [
        ("ann", "", None, False, 5),
        ("bob", "Ops", "ann", None, 0),
        ("cy", None, None, False, 0),
        ("new", "Lead", None, False, 0),
    ]


def test_merge_does_not_sort_bucketed_mirror(spark, configure, sample_dir, target):
    job = Job(spark, sample_dir, target)
    sorts = []
    original_save = DataFrameWriter.saveAsTable
    MirrorStore(job).store(job.inputs.mirror)
    username_expr = "explode(array(username, concat('𠮷 ', username))) AS username"
    changes_df = job.inputs.mirror.filter("is_active").selectExpr(
        username_expr, "'Lead' AS title"
    )

    def record_sorts_and_save(writer, *args, **kwargs):
        sorts.extend(find_plan_operators(writer._df, "Sort"))
        original_save(writer, *args, **kwargs)

    configure(NO_BROADCASTS)
    with patch.object(DataFrameWriter, "saveAsTable", record_sorts_and_save):
        merged_df = MirrorStore(job).apply(changes_df)
    assert sorts and not any(" info#" in sort for sort in sorts)
    assert collect_by_key(merged_df) == collect_by_key(
        apply_changes(job.inputs.mirror, changes_df)
    )


def test_bucket_count_doubles_when_buckets_exceed_target_size(
    spark, configure, sample_dir, tmp_path
):
    job = Job(spark, sample_dir, str(tmp_path / "Ann's 100% folder"))
    expected = collect_by_key(job.inputs.mirror)
    MirrorStore(job).store(job.inputs.mirror)
    total_bytes = sum(
        file.stat().st_size for file in Path(job.target).rglob("*.parquet")
    )
    configure({BUCKET_BYTES_CONF: str(total_bytes // 20)})
    assert (
        collect_by_key(MirrorStore(job).apply(job.inputs.mirror.select("username")))
        == expected
    )
    assert job.table("account_mirror").buckets == ("username", 32)


def test_incremental_manager_resolution_matches_full_recompute(spark):
    rng = random.Random(1)
    distinguished_names = [None, "", *(f"CN={n}" for n in range(40))]

    def make_random_account(user_id):
        dn_columns = {
            "distinguishedname": rng.choice(distinguished_names),
            "managerdn": rng.choice(distinguished_names),
        }
        return make_account(
            f"u{user_id}",
            is_deleted=rng.choice([False, False, True, None]),
            **dn_columns,
        )

    mirror_df = materialize(
        resolve_managers(
            make_df(spark, "account_mirror", map(make_random_account, range(100)))
        )
    )
    for _ in range(3):
        changes_df = make_df(
            spark,
            "account_mirror",
            map(make_random_account, rng.sample(range(130), 20)),
        )
        expected_df = materialize(
            resolve_managers(apply_changes(mirror_df, changes_df))
        )
        updates_df = materialize(
            compute_manager_updates(mirror_df, changes_df, was_resolved=True)
        )
        assert collect_by_key(
            apply_changes(apply_changes(mirror_df, changes_df), updates_df)
        ) == collect_by_key(expected_df)
        assert not updates_df.isEmpty()
        mirror_df = expected_df


def test_small_manager_update_does_not_sort_or_shuffle_mirror(
    spark, configure, large_dir
):
    mirror_df = Tables(spark, large_dir).mirror
    to_delete_df = mirror_df.filter("NOT is_deleted").orderBy("username").limit(3)
    changes_df = materialize(to_delete_df.selectExpr("username", "true AS is_deleted"))
    # Even a single mirror column exceeds this broadcast threshold.
    configure({"spark.sql.autoBroadcastJoinThreshold": "12k"})
    with noting_writes() as written_dfs:
        materialize(compute_manager_updates(mirror_df, changes_df, was_resolved=True))
    plans = " ".join(map(physical_plan, written_dfs))
    assert set(re.findall(r"(\w+Join) Left(?:Semi|Anti)", plans)) == {
        "BroadcastHashJoin"
    }
    assert len(re.findall(r"Join FullOuter", plans)) == 1


def test_stream_recomputes_all_managers_only_after_another_job_modifies_mirror(
    spark, tmp_path
):
    accounts = [
        make_account("boss", distinguishedname="CN=boss"),
        make_account("ann", managerdn="CN=boss"),
    ]
    data_dir = write_tables(tmp_path, account_mirror=accounts)

    def sync_and_get_manager(*entries):
        append_to_table(data_dir, "directory_feed", entries)
        return collect_by_key(sync_stream(spark, data_dir, data_dir))["ann"].manager

    assert sync_and_get_manager() == "boss"
    assert (
        sync_and_get_manager(entry(1, "acting", distinguishedName="CN=boss"))
        == "acting"
    )
    # Only a full recompute over the mirror would correct this stale value.
    stale_df = spark.createDataFrame(
        [("ann", "stale")], "username string, manager string"
    )
    MirrorStore(Job(spark, data_dir, data_dir)).apply(stale_df, managers_resolved=True)
    assert sync_and_get_manager(entry(2, "colleague", manager="CN=boss")) == "stale"
    upkeep.mirror_remap(spark, data_dir, data_dir)
    assert sync_and_get_manager(entry(3, "colleague")) == "acting"


def test_incremental_sync_of_resolved_mirror_matches_full_recompute(
    spark, sample_dir, tmp_path
):
    resolved_df = materialize(resolve_managers(Tables(spark, sample_dir).mirror))

    def run_sync(managers_resolved):
        target = str(tmp_path / f"marked {managers_resolved}")
        MirrorStore(Job(spark, sample_dir, target)).store(
            resolved_df, managers_resolved=managers_resolved
        )
        with patch.object(
            sync.managers, "resolve_managers", wraps=resolve_managers
        ) as full_recompute_spy:
            with noting_writes() as written_dfs:
                mirror = collect_by_key(sync.sync_cycle(spark, sample_dir, target))
        assert full_recompute_spy.called != managers_resolved
        (wide_df,) = (df for df in written_dfs if " info#" in physical_plan(df))
        assert not any(
            " info#" in shuffle for shuffle in find_plan_operators(wide_df, "Exchange")
        )
        assert collect_by_key(sync.sync_cycle(spark, sample_dir, target)) == mirror
        return mirror

    incremental_result = run_sync(True)
    assert incremental_result == run_sync(False)
    assert any(
        incremental_result[name].manager != row.manager
        for name, row in collect_by_key(resolved_df).items()
    )


def test_sync_reassigns_reports_of_deleted_manager_and_only_full_sync_recomputes_all(
    spark, tmp_path
):
    accounts = [
        make_account(name, distinguishedname="CN=boss") for name in ("boss", "deputy")
    ]
    accounts += [
        make_account(
            "ann", managerdn="CN=boss", manager="boss", distinguishedname="CN=ann"
        )
    ]
    accounts += [make_account("bob", managerdn="CN=ann", manager="stale")]
    snapshot = [entry(seq, name) for seq, name in enumerate(["deputy", "ann", "bob"])]
    data_dir = write_tables(
        tmp_path, account_mirror=accounts, directory_snapshot=snapshot
    )
    store = MirrorStore(Job(spark, data_dir, data_dir))
    store.store(store.current(), managers_resolved=True)
    for job, expected_bob_manager in (
        (sync.sync_cycle, "stale"),
        (sync.sync_cycle_full, "ann"),
    ):
        mirror = collect_by_key(job(spark, data_dir, data_dir))
        assert (mirror["ann"].manager, mirror["bob"].manager) == (
            "deputy",
            expected_bob_manager,
        )


def test_avatar_check_hashes_only_payloads_without_cached_result(spark, tmp_path):
    def make_payloads(**contents):
        urls = {name: make_avatar_url(name) for name in contents} | {
            "stock": PLACEHOLDER_URL
        }
        return [
            {"url": urls[name], "content": content}
            for name, content in contents.items()
        ]

    accounts = [make_account(name, mail=name) for name in ("ann", "bob", "cy")]
    data_dir = write_tables(
        tmp_path, account_mirror=accounts, avatar_payloads=make_payloads(ann=b"a")
    )

    def run_and_get_hashed_payloads(day):
        with patch(
            "musterbook.plans.pictures.picture_verdicts", wraps=picture_verdicts
        ) as classifier_spy:
            flags_df = sync.avatar_check(spark, data_dir, data_dir, date(2024, 4, day))
        tables = Tables(spark, data_dir)
        expected_df = update_avatar_flags(
            tables.mirror, tables.payloads, date(2024, 4, day)
        )
        assert collect_by_key(flags_df) == collect_by_key(
            expected_df.select(*flags_df.columns)
        )
        hashed_dfs = (call.args[0] for call in classifier_spy.call_args_list)
        return sorted(
            row.content for payloads_df in hashed_dfs for row in payloads_df.collect()
        )

    def replace_last_part_file(rows):
        (tmp_path / "avatar_payloads.parquet" / "part-2.parquet").unlink()
        append_to_table(data_dir, "avatar_payloads", rows)

    append_to_table(data_dir, "avatar_payloads", make_payloads(bob=b"b"))
    assert run_and_get_hashed_payloads(1) == [b"a", b"b"]
    assert run_and_get_hashed_payloads(2) == []
    append_to_table(data_dir, "avatar_payloads", make_payloads(cy=b"c"))
    assert run_and_get_hashed_payloads(3) == [b"c"]
    replace_last_part_file(make_payloads(cy=b"c" * 8192))
    assert run_and_get_hashed_payloads(4) == [b"c" * 8192]
    replace_last_part_file(make_payloads(stock=b"b"))
    assert run_and_get_hashed_payloads(5) == [b"a", b"b", b"b"]


@pytest.mark.parametrize("name", ["sync_watermark", "avatar_check_due"])
def test_max_date_reports_use_parquet_aggregate_pushdown(
    spark, sample_dir, target, name
):
    sync.resolve_managers(spark, sample_dir, target)
    source_report_df, target_report_df = (
        REPORTS[name](spark, data_dir) for data_dir in (sample_dir, target)
    )
    for report_df in (source_report_df, target_report_df):
        assert re.search(r"PushedAggregation: \[MAX\(\w+\)\]", physical_plan(report_df))
        assert report_df.sparkSession is spark
    assert collect_tuples(target_report_df) == collect_tuples(source_report_df)


def test_job_reads_watermark_with_single_pushed_down_aggregate(
    spark, sample_dir, target
):
    store = MirrorStore(Job(spark, sample_dir, target))
    (expected,) = store.store(store.current()).selectExpr("max(changed)").first()
    df_class = type(store.current())
    with patch.object(
        df_class, "collect", autospec=True, side_effect=df_class.collect
    ) as collect_spy:
        assert store.latest("changed") == expected
    ((collected_df,),) = (call.args for call in collect_spy.call_args_list)
    assert "PushedAggregation: [MAX(changed)]" in physical_plan(collected_df)


def test_watermark_ignores_footer_stats_for_all_null_or_reordered_columns(
    spark, tmp_path, target
):
    source_dir = write_tables(tmp_path / "source", account_mirror=[make_account("bob")])
    account_df = make_df(
        spark,
        "account_mirror",
        [make_account("ann", changed=AS_OF, created=date(2030, 1, 1))],
    )
    column_swaps = {"created": "changed", "changed": "created"}
    account_df = account_df.select(
        *(column_swaps.get(name, name) for name in account_df.columns)
    )
    account_df.write.parquet(f"{source_dir}/account_mirror.parquet", "append")
    account_df.coalesce(1).write.parquet(f"{tmp_path}/account_mirror.parquet")
    sync.resolve_managers(spark, source_dir, target)
    for data_dir in (source_dir, str(tmp_path), target):
        assert REPORTS["sync_watermark"](spark, data_dir).first().max_changed == AS_OF
