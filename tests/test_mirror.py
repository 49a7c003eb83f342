"""Tests for account mirror upserts, soft deletes and manager resolution."""

from datetime import date

from musterbook.directory.entries import latest_entries, valid_entries
from musterbook.directory.managers import (
    manager_changes,
    manager_link_audit,
    resolve_managers,
)
from musterbook.directory.mirror import soft_delete, upsert_accounts
from tests.support.rows import (
    AS_OF,
    make_account,
    collect_by_key,
    entry,
    make_df,
    collect_tuples,
)


def make_mirror_df(spark, *accounts):
    return make_df(spark, "account_mirror", accounts)


def make_accounts_df(spark, *entries):
    return latest_entries(valid_entries(make_df(spark, "directory_feed", entries)))


def test_upsert_overwrites_only_provided_attributes(spark):
    mirror_df = make_mirror_df(
        spark,
        make_account("ann", title="Dev", office="Oslo", counter=3),
        make_account("bob", is_deleted=True),
        make_account("cy", is_deleted=None, is_active=None, counter=7),
    )
    updates_df = make_accounts_df(
        spark,
        entry(1, "ann", control="514", extensionAttribute3=""),
        entry(2, "bob"),
        entry(3, "Ann"),
    )
    merged_df = upsert_accounts(mirror_df, updates_df)
    columns = ("username", "title", "office", "is_active", "is_deleted", "counter")
    assert sorted(collect_tuples(merged_df, *columns)) == [
        ("Ann", None, None, True, False, 0),
        ("ann", "Dev", "", False, False, 4),
        ("bob", None, None, True, True, 1),
        ("cy", None, None, None, None, 7),
    ]


def test_upsert_is_idempotent_except_for_counter(spark):
    updates_df = make_accounts_df(spark, entry(1, "ann", title="Lead"), entry(2, "new"))
    first_run_df = upsert_accounts(
        make_mirror_df(spark, make_account("ann"), make_account("bob")), updates_df
    )
    rerun_df = upsert_accounts(first_run_df, updates_df)
    assert collect_by_key(rerun_df.drop("counter")) == collect_by_key(
        first_run_df.drop("counter")
    )
    assert dict(collect_tuples(rerun_df, "username", "counter")) == {
        "ann": 2,
        "bob": 0,
        "new": 1,
    }


def test_soft_delete_marks_only_live_accounts_missing_from_snapshot(spark):
    earlier_deletion_date = date(2020, 1, 1)
    mirror_df = make_mirror_df(
        spark,
        make_account("listed"),
        make_account("missing"),
        make_account(""),
        make_account("gone", is_deleted=True, deleted=earlier_deletion_date),
        make_account("unsure", is_deleted=None),
    )
    entries = [entry(1, "listed", control=None), entry(2, "Missing"), entry(3, None)]
    snapshot_df = make_df(spark, "directory_snapshot", entries)
    result_df = soft_delete(mirror_df, snapshot_df, AS_OF)
    assert sorted(collect_tuples(result_df, "username", "is_deleted", "deleted")) == [
        ("", False, None),
        ("gone", True, earlier_deletion_date),
        ("listed", False, None),
        ("missing", True, AS_OF),
        ("unsure", None, None),
    ]
    assert collect_by_key(
        soft_delete(result_df, snapshot_df, date(2025, 1, 1))
    ) == collect_by_key(result_df)


def test_manager_resolves_to_min_live_username_and_is_never_cleared(spark):
    mirror_df = make_mirror_df(
        spark,
        make_account("a-gone", distinguishedname="CN=boss", is_deleted=True),
        make_account("boss", distinguishedname="CN=boss", is_active=False),
        make_account("boss2", distinguishedname="CN=boss"),
        make_account("stale", managerdn="CN=boss", manager="old"),
        make_account("unset", managerdn="CN=boss"),
        make_account("dangling", managerdn="cn=boss", manager="old"),
    )
    assert collect_tuples(manager_changes(mirror_df)) == [("stale", "old", "boss")]
    resolved_df = resolve_managers(mirror_df)
    managers = dict(
        collect_tuples(resolved_df.filter("manager IS NOT NULL"), "username", "manager")
    )
    assert managers == {"stale": "boss", "unset": "boss", "dangling": "old"}
    assert manager_changes(resolved_df, fill_missing=True).isEmpty()


def test_manager_link_audit_reports_first_problem_per_account(spark):
    mirror_df = make_mirror_df(
        spark,
        make_account("none_given", managerdn="", distinguishedname="CN=twice"),
        make_account("dangling", managerdn="CN=nobody", distinguishedname="CN=twice"),
        make_account("gone", distinguishedname="CN=gone", is_deleted=True),
        make_account("not_live", managerdn="CN=gone", distinguishedname="CN=works"),
        make_account("ambiguous", managerdn="CN=twice"),
        make_account(
            "self", managerdn="CN=self", distinguishedname="CN=self", is_active=None
        ),
        make_account("disabled", managerdn="CN=self"),
        make_account("fine", managerdn="CN=works"),
    )
    problems = dict(
        collect_tuples(manager_link_audit(mirror_df), "username", "problem")
    )
    expected_problems = (
        "none_given",
        "dangling",
        "not_live",
        "ambiguous",
        "self",
        "disabled",
    )
    assert problems == {name: name for name in expected_problems}
