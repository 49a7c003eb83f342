"""Example-based tests for subtle report rules in the Spark and SQL implementations."""

import random
from datetime import date, timedelta

import duckdb
import pytest

from musterbook.definitions import load_sql_definition
from musterbook.functions.dates import calendar_age
from musterbook.org.chart import org_chart
from musterbook.org.defects import acting_managers
from musterbook.settings import HEAVY_KEY_ROWS_CONF
from musterbook.sources.tables import Tables
from musterbook.workforce.headcount import employees_per_office, reports_by_vp
from musterbook.workforce.identity import identity_clusters, rehire_candidates
from musterbook.workforce.leavers import recent_terminations
from tests.support.compare import assert_matches_sql
from tests.support.plans import noting_writes, collect_shuffle_metrics
from tests.support.rows import make_account, make_df, collect_tuples, write_tables


def make_mirror_df(spark, *accounts):
    return make_df(spark, "account_mirror", accounts)


def make_mirror_with_values(spark, column, values):
    return make_mirror_df(
        spark,
        *(make_account(f"u{i}", **{column: value}) for i, value in enumerate(values)),
    )


def test_offices_at_same_site_are_counted_separately(spark):
    mirror_df = make_mirror_with_values(
        spark, "office", ["LOND1", "LOND1", "LOND2", None]
    )
    assert collect_tuples(employees_per_office(mirror_df)) == [("LOND", 2), ("LOND", 1)]


def test_null_vp_group_reports_zero_but_sorts_by_row_count(spark):
    mirror_df = make_mirror_with_values(spark, "vp", [None, None, None, "a", "a"])
    assert collect_tuples(reports_by_vp(mirror_df)) == [(None, 0), ("a", 2)]


def test_one_month_lookback_clamps_to_end_of_shorter_month(spark):
    leaver_attrs = {
        "is_deleted": True,
        "is_active": False,
        "givenname": "",
        "country": "",
    }
    mirror_df = make_mirror_df(
        spark,
        make_account("february", changed=date(2024, 2, 29), **leaver_attrs),
        make_account("march", changed=date(2024, 3, 1), **leaver_attrs),
        make_account("ahead", changed=date(2025, 1, 1), **leaver_attrs),
    )
    actual = collect_tuples(
        recent_terminations(mirror_df, date(2024, 3, 31)), "username"
    )
    assert sorted(actual) == [("ahead",), ("march",)]


def test_calendar_age_matches_duckdb_around_month_ends(spark):
    dates = [date(2023, 12, 25) + timedelta(days=offset) for offset in range(0, 470, 2)]
    pairs = [(start, end) for start in dates for end in dates[::7]]
    ages_df = spark.createDataFrame(pairs, "born date, today date").selectExpr(
        "born", "today", *calendar_age("born", "today")
    )
    expected = duckdb.execute(
        """SELECT born, today, year(span), month(span), day(span)
           FROM (SELECT *, age(today::TIMESTAMP, born::TIMESTAMP) AS span
                 FROM (SELECT unnest(?) AS born, unnest(?) AS today))""",
        [list(column) for column in zip(*pairs, strict=True)],
    ).fetchall()
    assert sorted(collect_tuples(ages_df)) == sorted(expected)


def test_accounts_in_manager_cycle_are_not_their_own_managers(spark):
    mirror_df = make_mirror_df(
        spark,
        make_account("a", manager="b"),
        make_account("b", manager="a", is_active=False),
    )
    assert sorted(collect_tuples(org_chart(mirror_df))) == [
        ("a", "b", 1),
        ("b", "a", 1),
    ]
    assert collect_tuples(acting_managers(mirror_df)) == [("a", "b", None, None)]


def test_identity_clusters_match_on_email_or_mobile_but_not_across_fields(spark):
    # The contact details are synthetic.
    mirror_df = make_mirror_df(
        spark,
        make_account("c", mail=" Jo@example.com"),
        make_account("b", mail="jo@example.com", mobile="+1 555"),
        make_account("a", mobile="1-555"),
        make_account("d", mail="1555", mobile="none"),
        make_account("e", mobile="none"),
    )
    expected = [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
        ("e", "e", 1),
    ]
    assert sorted(collect_tuples(identity_clusters(mirror_df))) == expected


def test_rehires_prefer_lowest_edit_distance_and_count_transposition_as_two(spark):
    def make_leaver(username, name, day):
        return make_account(
            username,
            name=name,
            country="SE",
            is_deleted=True,
            deleted=date(2020, 1, day),
        )

    def make_joiner(name):
        return make_account(name, name=name, country="SE", created=date(2020, 1, 20))

    mirror_df = make_mirror_df(
        spark,
        make_leaver("old", "Anna", 1),
        make_leaver("recent", "Anne", 10),
        make_leaver("not yet gone", "Anna", 21),
        *map(make_joiner, ["anna ", "Ann", "Hanna", "𠮷nna", "Nana"]),
    )
    assert sorted(collect_tuples(rehire_candidates(mirror_df))) == [
        ("Ann", "recent", 1, 10),
        ("Hanna", "old", 1, 19),
        ("anna ", "old", 0, 19),
        ("𠮷nna", "old", 1, 19),
    ]


def leaver(username, name, country="SE"):
    return make_account(
        username, name=name, country=country, is_deleted=True, deleted=date(2020, 1, 1)
    )


def joiner(username, name, country="SE"):
    return make_account(username, name=name, country=country, created=date(2020, 1, 20))


@pytest.mark.parametrize("heavy_key_rows", ["100000", "20"])
def test_rehires_match_names_edited_at_any_position(
    spark, configure, tmp_path, heavy_key_rows
):
    configure({HEAVY_KEY_ROWS_CONF: heavy_key_rows})
    accounts = []
    for length in range(1, 9):
        name = "ab𠮷defgh"[:length]
        spans = [
            (start, end)
            for start in range(length + 1)
            for end in (start, start + 1, start + 2)
        ]
        variants = {
            name[:start] + replacement + name[end:]
            for start, end in spans
            for replacement in ("", "x")
        }
        # Give each pair its own country so no other name can keep it in the candidate set.
        for variant in sorted(variants):
            pair_id = f"{name} {variant}"
            accounts += [
                leaver(f"old {pair_id}", name, pair_id),
                joiner(f"new {pair_id}", variant, pair_id),
            ]
    source = write_tables(
        tmp_path, account_mirror=[*accounts, joiner("twin", "a", "a a")]
    )
    candidates_df = rehire_candidates(Tables(spark, source).mirror)
    assert_matches_sql(candidates_df, source, load_sql_definition("rehire_candidates"))


def test_rehires_skip_nulls_and_preserve_duplicates(spark):
    invalid_rows = [(None, "SE"), ("", "SE"), ("  ", "SE"), ("Ann", None)]
    mirror_df = make_mirror_df(
        spark,
        *(leaver(f"old{i}", *row) for i, row in enumerate(invalid_rows)),
        *(joiner(f"new{i}", *row) for i, row in enumerate(invalid_rows)),
        *[leaver("old", "Ann"), joiner("new", "Ann")] * 2,
        joiner("undated", "Ann") | {"created": None},
        joiner("unknown", "Ann") | {"is_deleted": None},
    )
    assert collect_tuples(rehire_candidates(mirror_df)) == [("new", "old", 0, 19)] * 2
    assert rehire_candidates(make_mirror_df(spark)).isEmpty()


@pytest.mark.filterwarnings("ignore:adaptive skew joins are off")
def test_shuffle_volume_is_bounded_for_long_unmatched_names(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    rng = random.Random(1)
    names = ["".join(rng.choices("abcdefgh", k=40)) for _ in range(200)]
    mirror_df = make_mirror_df(
        spark, *(rng.choice([leaver, joiner])(name, name) for name in names)
    )
    with noting_writes() as written_dfs:
        candidates_df = rehire_candidates(mirror_df)
    shuffled_row_count = sum(
        count
        for df in [*written_dfs, candidates_df]
        for _, count in collect_shuffle_metrics(df)
    )
    assert 0 < shuffled_row_count <= 5 * len(names)
