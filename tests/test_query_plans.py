"""Tests for the physical plan properties that determine performance on large tables."""

import pytest

from musterbook.avatars.flags import update_avatar_flags
from musterbook.directory.changes import directory_changes
from musterbook.directory.entries import latest_entries, valid_entries
from musterbook.directory.managers import resolve_managers
from musterbook.directory.mirror import soft_delete, upsert_accounts
from musterbook.registry import REPORTS
from musterbook.sources.tables import Tables
from tests.support.plans import find_plan_operators, physical_plan
from tests.support.rows import AS_OF

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def tables(spark, sample_dir):
    return Tables(spark, sample_dir)


def find_shuffles_with_column(df, column):
    return [
        shuffle
        for shuffle in find_plan_operators(df, "Exchange")
        if f" {column}#" in shuffle
    ]


def test_small_upsert_avoids_shuffle(tables):
    changes_df = latest_entries(directory_changes(tables.feed, tables.mirror))
    assert not find_plan_operators(
        upsert_accounts(tables.mirror, changes_df), "Exchange"
    )


def test_avatar_delete_and_manager_steps_share_one_full_row_shuffle(tables, configure):
    configure(NO_BROADCASTS)
    flagged_df = update_avatar_flags(tables.mirror, tables.payloads, AS_OF)
    synced_df = resolve_managers(soft_delete(flagged_df, tables.snapshot, AS_OF))
    assert len(find_shuffles_with_column(synced_df, "info")) == 1
    assert len(find_plan_operators(synced_df, "Generate")) == 1


def test_entries_are_parsed_once_across_multiple_filters(tables):
    filtered_df = valid_entries(tables.feed).filter("is_active AND changed > created")
    assert physical_plan(filtered_df).count("RLIKE") == 3


@pytest.mark.parametrize(
    "name", ["avatar_fetch_list", "payload_matches", "shared_avatars"]
)
def test_avatar_payloads_are_never_shuffled(spark, configure, sample_dir, name):
    configure(NO_BROADCASTS)
    assert not find_shuffles_with_column(REPORTS[name](spark, sample_dir), "content")


def test_missing_accounts_prunes_snapshot_scan_to_key_column(spark, sample_dir):
    plan = physical_plan(REPORTS["missing_accounts"](spark, sample_dir))
    assert "ReadSchema: struct<entry_key:string>" in plan


def test_termination_filter_is_pushed_down_to_scan(spark, sample_dir):
    (scan,) = find_plan_operators(
        REPORTS["terminations_by_country"](spark, sample_dir), "Scan parquet"
    )
    assert "GreaterThan(changed,2024-02-29)" in scan
    assert "Output [5]" in scan
