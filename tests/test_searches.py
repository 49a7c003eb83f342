"""Tests for extracting references from saved searches."""

import random

from musterbook.definitions import load_sql_definition
from musterbook.tracker.queries import filter_dependencies
from musterbook.tracker.searches import search_references
from tests.support.compare import assert_matches_sql
from tests.support.rows import make_account, make_df, collect_tuples, write_tables

SEARCHES = {
    'PROJECT=OPS and status ! = "In Review" ORDER BY key = OPS-1': [
        "OPS",
        "In Review",
        "OPS-1",
    ],
    'assignee NOT IN (ann,"bob, jr", ann) or reporter in("")': ["ann", "bob, jr", ""],
    "assignee = currentUser() or creator in (ann, membersOf(x)) or key in (A B) or key in ()": [],
    'summary ~ "project = OPS" and "project" = OPS and status >= 2 and project == OPS': [],
    "project = status = in": ["status", "in"],
    'creator = "never (closed': ["never (closed"],
    "Key = A and project\xa0= OPS and project in (A,) and status =": [],
    f"key in ({', '.join(map(str, range(9000)))})": list(map(str, range(9000))),
    None: [],
}


def test_extracts_references_from_field_comparisons(spark):
    filters = [
        {"id": filter_id, "reqcontent": search}
        for filter_id, search in enumerate(SEARCHES)
    ]
    actual = collect_tuples(
        search_references(make_df(spark, "saved_filters", filters)),
        "filter_id",
        "target",
    )
    assert actual == [
        (n, target) for n, targets in enumerate(SEARCHES.values()) for target in targets
    ]


def test_random_searches_match_sql_definition(spark, tmp_path):
    rng = random.Random(1)
    tokens = [
        *'    ==!(),"~\t\x0b',
        " project ",
        " Status ",
        " KEY ",
        " assignee ",
        " creator = ",
    ]
    tokens += [
        " in (",
        " not ",
        "OPS",
        "OPS-1 ",
        "OPS-2 ",
        "ann",
        "bob ",
        '"ann")',
        ",bob",
        "key=",
    ]
    searches = ("".join(rng.choices(tokens, k=rng.randrange(25))) for _ in range(6000))
    data_dir = write_tables(
        tmp_path,
        saved_filters=[
            {"id": n, "reqcontent": search} for n, search in enumerate(searches)
        ],
        tracker_catalog=[{"id": 1, "source_table": "project", "label": "OPS"}],
        tracker_issues=[
            {"id": 1, "project": 1, "issuenum": 1},
            {"id": 2, "project": 1, "issuenum": 2, "security": 1},
        ],
        tracker_users=[{"id": 1, "user_name": "ann"}, {"id": 2, "user_name": "bob"}],
        account_mirror=[make_account("bob", is_deleted=True), make_account("OPS")],
    )
    dependencies_df = filter_dependencies(spark, data_dir)
    assert_matches_sql(
        dependencies_df, data_dir, load_sql_definition("filter_dependencies")
    )
    assert set(collect_tuples(dependencies_df, "kind", "target", "state")) >= {
        ("issue", "OPS-1", "known"),
        ("issue", "OPS-2", "unknown"),
        ("user", "ann", "known"),
        ("user", "bob", "left"),
        ("user", "OPS", "unknown"),
    }
