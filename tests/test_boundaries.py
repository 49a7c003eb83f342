"""Boundary tests for the time series and audit reports, with hand-computed expected values."""

from datetime import date, datetime

import pytest

from musterbook.directory import queries as directory
from musterbook.org import queries as org
from musterbook.tracker import queries as tracker
from musterbook.workforce import queries as workforce
from tests.support.compare import assert_same_rows
from tests.support.rows import AS_OF, make_account, entry, write_tables

GIB = 1 << 30


@pytest.fixture
def run(spark, tmp_path):
    return lambda report, **tables: report(
        spark, write_tables(tmp_path, **tables)
    ).collect()


def make_deleted_account(username, created, deleted, **columns):
    return make_account(
        username, created=created, is_deleted=True, deleted=deleted, **columns
    )


def records(source_table, *rows):
    return [
        {"id": row_id, "source_table": source_table, **row}
        for row_id, row in enumerate(rows)
    ]


def march_date(day):
    return date(2024, 3, day)


def ldap_timestamp(day, hour=12):
    return f"202403{day:02}{hour:02}0000.0Z"


def test_attrition_clamps_departures_to_hire_date_and_ignores_future_ones(run):
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    mirror = [
        make_account("stays", created=date(2024, 1, 31)),
        make_deleted_account("by last change", january, None, changed=march_date(30)),
        make_deleted_account("leaves tomorrow", january, march_date(31)),
        make_account("live despite a date", created=january, deleted=february),
        make_deleted_account(
            "left before joining", february, date(2023, 5, 5), region="N"
        ),
        make_account("today", created=march_date(30), region="N"),
        make_account("tomorrow", created=march_date(31)),
        make_account("unknown", created=january, is_deleted=None),
        make_deleted_account("undated", january, None),
    ]
    assert_same_rows(
        run(workforce.monthly_attrition, account_mirror=mirror),
        [
            (None, january, 4, 0, 4, None),
            (None, february, 0, 0, 4, 0.0),
            (None, march_date(1), 0, 1, 3, 0.25),
            ("N", february, 1, 1, 0, None),
            ("N", march_date(1), 1, 0, 1, None),
        ],
    )


def test_cohort_retention_excludes_departures_on_or_before_year_end(run):
    hire_date = date(2022, 6, 1)
    departure_dates = [
        date(2020, 1, 1),
        date(2022, 12, 31),
        date(2023, 1, 1),
        march_date(30),
        march_date(31),
    ]
    mirror = [make_deleted_account(str(day), hire_date, day) for day in departure_dates]
    mirror += [
        make_account("new", created=AS_OF, company="B"),
        make_account("later", created=march_date(31)),
    ]
    mirror += [
        make_deleted_account("undated", hire_date, None),
        make_account("unknown", created=hire_date, is_deleted=None),
    ]
    assert_same_rows(
        run(workforce.cohort_retention, account_mirror=mirror),
        [
            (None, 2022, 2022, 5, 3, 0.6),
            (None, 2022, 2023, 5, 2, 0.4),
            (None, 2022, 2024, 5, 1, 0.2),
            ("B", 2024, 2024, 1, 1, 1.0),
        ],
    )


def test_backfill_includes_records_before_start_date_and_rounds_after_summing(run):
    timestamps = [
        datetime(2001, 1, 1),
        datetime(2024, 3, 29, 23, 59, 59),
        datetime(2024, 3, 31),
        None,
    ]
    attachments = records(
        "fileattachment",
        {"created": timestamps[0]},
        {"created": timestamps[1], "filesize": GIB // 2 - 1},
        {"created": datetime(2024, 3, 30), "filesize": 1},
    )
    workflow_values = zip(
        [timestamps[0], *[timestamps[1]] * 3],
        ["flow", "flow", "Flow", None],
        strict=True,
    )
    workflows = records(
        "os_wfentry", *({"created": ts, "name": name} for ts, name in workflow_values)
    )
    actual = run(
        tracker.stats_backfill,
        daily_stats=[{"stat_date": march_date(28)}, {"stat_date": march_date(30)}],
        tracker_issues=[
            {"id": n, "created": ts, "security": 1} for n, ts in enumerate(timestamps)
        ],
        tracker_records=attachments + workflows,
    )
    assert_same_rows(
        actual,
        [
            (march_date(28), True, 1, 0, 0, 0, 1, 1, None),
            (march_date(29), False, 2, 0, 0, 0, 2, 2, 0),
            (march_date(30), True, 2, 0, 0, 0, 3, 2, 1),
        ],
    )


def test_growth_forward_fills_gaps_and_lags_by_calendar_days(run):
    issue_counts = {
        date(2024, 2, 29): None,
        march_date(1): 10,
        march_date(2): 7,
        march_date(29): None,
        march_date(30): 12,
    }
    stats = [{"stat_date": day, "issues": value} for day, value in issue_counts.items()]
    actual = run(
        tracker.stats_growth,
        daily_stats=[*stats, {"stat_date": march_date(31), "users": 1}],
    )
    series = {row.stat_date: row[2:] for row in actual}
    assert (len(actual), {row.metric for row in actual}) == (30, {"issues"})
    assert [series[march_date(day)] for day in (1, 2, 28, 29, 30)] == [
        (10, False, None, None),
        (7, False, -3, None),
        (7, True, 0, None),
        (7, True, 0, -3),
        (12, False, 5, 5),
    ]


def test_storage_forecast_starts_from_zero_in_month_before_first_attachment(run):
    attachments = [
        (1, datetime(2024, 1, 31), 100),
        (1, datetime(2024, 3, 31, 23, 59), 200),
        (1, datetime(2024, 4, 1), 999),
        (1, datetime(2023, 1, 1), 0),
        (2, datetime(2024, 1, 1), 999),
        (3, datetime(2024, 1, 1), 999),
    ]
    rows = (
        dict(zip(("issue_id", "created", "filesize"), attachment, strict=True))
        for attachment in attachments
    )
    actual = run(
        tracker.storage_forecast,
        tracker_issues=[{"id": 1, "project": 5, "security": 1}, {"id": 2}],
        tracker_records=records("fileattachment", *rows),
    )
    # The least-squares fit of 0, 100, 100 and 300 has a slope of 90.
    assert_same_rows(actual, [(5, 4, 300, 90.0, 300 + 12 * 90.0)])


def test_escalates_only_overdue_issues_between_non_deleted_accounts(run):
    managers = {"top": "gone", "ann": "top", "bob": "ann", "cy": "top", "far": "gone"}
    mirror = [make_account(name, manager=manager) for name, manager in managers.items()]
    overdue_issue = {
        "assignee": "bob",
        "reporter": "cy",
        "duedate": datetime(2024, 3, 29, 23, 59),
    }
    variants = [{}, {"reporter": "bob"}, {"reporter": "far"}, {"reporter": "gone"}]
    variants += [{"duedate": datetime(2024, 3, 30)}, {"security": 1}, {"resolution": 1}]
    actual = run(
        org.issue_escalation,
        account_mirror=[*mirror, make_account("gone", is_deleted=True)],
        tracker_issues=[
            {"id": n, **overdue_issue, **variant} for n, variant in enumerate(variants)
        ],
    )
    assert_same_rows(
        actual,
        [
            (0, "bob", "cy", "top", 2, 1),
            (1, "bob", "bob", "bob", 0, 0),
            (2, "bob", "far", None, None, None),
        ],
    )


def test_activity_is_attributed_to_new_department_from_start_of_transfer_date(run):
    feed = [
        entry(1, "ann", ldap_timestamp(10, 23), department="New"),
        entry(2, "ann", ldap_timestamp(11)),
    ]
    feed.append(entry(3, "ann", ldap_timestamp(20), department=""))
    feed.append(entry(4, "ann", ldap_timestamp(2), control="x", department="Invalid"))
    events = [
        ("ann", 9),
        ("ann", 10),
        ("ann", 12),
        ("ann", 20),
        ("Ann", 20),
        (None, 20),
    ]
    rows = (
        {"author": author, "created": datetime(2024, 3, day)} for author, day in events
    )
    actual = run(
        tracker.activity_by_department_asof,
        account_mirror=[make_account("ann", department="Stored")],
        directory_feed=feed * 2,
        tracker_records=records("jiraaction", *rows, {"author": "ann"}),
    )
    expected_counts = [("Stored", 1, 1), ("New", 2, 1), ("", 1, 1), (None, 2, 1)]
    assert_same_rows(actual, [(march_date(1), *row) for row in expected_counts])


def test_drift_compares_mirror_with_latest_valid_snapshot_entry(run):
    mirror = [
        make_account("ann", title="Dev", mail="a", fax=""),
        make_account("back", is_deleted=True),
    ]
    mirror += [
        make_account(name, title="Dev", is_deleted=None) for name in ("same", "invalid")
    ]
    snapshot = [
        entry(1, "ann", ldap_timestamp(2), title="dev", c="", mail="a"),
        entry(2, "ann", ldap_timestamp(1), title="Dev", facsimileTelephoneNumber=""),
        entry(3, "back"),
        entry(4, "same", title="Dev"),
        entry(5, "invalid", control="x"),
    ]
    assert_same_rows(
        run(
            directory.mirror_drift,
            account_mirror=mirror,
            directory_snapshot=snapshot * 2,
        ),
        [("ann", False, ["country", "title"], ["fax"]), ("back", True, [], [])],
    )


def test_sync_preview_includes_entries_on_watermark_date(run):
    mirror = [
        make_account("ann", changed=march_date(25), title="Dev", mail="kept"),
        make_account("late"),
    ]
    feed = [
        entry(1, "ann", ldap_timestamp(25, 0), "514", title="Dev", c=""),
        entry(2, "new", ldap_timestamp(26)),
    ]
    actual = run(
        directory.sync_preview,
        account_mirror=[
            *mirror,
            make_account(""),
            make_account("gone", is_deleted=True),
        ],
        directory_feed=[
            *feed,
            *feed,
            entry(3, "late", ldap_timestamp(24, 23), title="Lead"),
        ],
        directory_snapshot=[entry(1, "late", control="x")],
    )
    row_level_changes = [("ann", "delete"), ("new", "insert"), ("new", "delete")]
    assert_same_rows(
        actual,
        [
            ("ann", "update", "country", None, ""),
            ("ann", "update", "is_active", "true", "false"),
            *((*row, None, None, None) for row in row_level_changes),
        ],
    )


def test_offboarding_uses_start_of_last_consecutive_run_of_disabled_entries(run):
    states = [
        (1, 12, "514"),
        (3, 8, "512"),
        (3, 9, "514"),
        (10, 12, "514"),
        (11, 12, "512"),
    ]
    feed = [
        entry(n, "Ann", ldap_timestamp(day, hour), control)
        for n, (day, hour, control) in enumerate(states)
    ]
    actual = run(
        workforce.offboarding_lag,
        account_mirror=[
            make_deleted_account("Ann", None, march_date(10)),
            make_deleted_account(
                "bob", None, None, changed=march_date(5), is_active=False
            ),
            make_deleted_account("cy", None, march_date(7), changed=march_date(5)),
            make_account("live"),
        ],
        directory_feed=[
            *feed,
            entry(8, "bob", ldap_timestamp(1), "514"),
            entry(9, "bob", ldap_timestamp(2)),
        ],
        tracker_records=records(
            "changeitem", {"author": "aNN", "created": datetime(2024, 3, 12)}
        ),
    )
    assert_same_rows(
        actual,
        [
            ("Ann", march_date(12), march_date(3), "feed", march_date(10), -9, 7, -2),
            ("bob", None, march_date(5), "mirror", None, None, None, None),
            ("cy", None, None, None, march_date(7), None, None, None),
        ],
    )
