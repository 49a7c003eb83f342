"""Rollups and escalation of open issues along reporting lines."""

from datetime import date

from pyspark.sql import DataFrame

from musterbook.functions.accounts import LIVE
from musterbook.functions.sql import exprs
from musterbook.functions.tracker import OPEN, VISIBLE, past_due
from musterbook.operators.joins import lookup_join
from musterbook.operators.trees import find_lowest_common_ancestors, aggregate_subtrees
from musterbook.org.chart import build_manager_edges


def org_issue_rollup(issues: DataFrame, mirror: DataFrame, as_of: date) -> DataFrame:
    """Count open and overdue issues per account, including its direct and indirect reports."""
    assignee_counts = (
        issues.filter(f"{VISIBLE} AND {OPEN}")
        .groupBy(*exprs("assignee AS node"))
        .agg(*exprs("count(*) AS open", f"count_if({past_due(as_of)}) AS overdue"))
    )
    edges = build_manager_edges(mirror.filter(LIVE)).join(
        assignee_counts, "node", "left"
    )
    team_totals = aggregate_subtrees(edges, ["open", "overdue"]).toDF(
        "node", "team_open", "team_overdue"
    )
    return (
        team_totals.filter("team_open > 0")
        .join(assignee_counts, "node", "left")
        .selectExpr(
            "node AS username", "nvl(open, 0) AS own_open", "team_open", "team_overdue"
        )
    )


def issue_escalation(issues: DataFrame, mirror: DataFrame, as_of: date) -> DataFrame:
    """Find the lowest common manager for each overdue issue with a live assignee and reporter."""
    overdue_issues = issues.filter(f"{VISIBLE} AND {OPEN} AND {past_due(as_of)}")
    pairs = overdue_issues.selectExpr("id", "assignee AS a", "reporter AS b")
    common_ancestors = find_lowest_common_ancestors(
        build_manager_edges(mirror.filter(LIVE)), pairs
    )
    return lookup_join(pairs, common_ancestors, "a", "b", how="inner").selectExpr(
        "id AS issue_id",
        "a AS assignee",
        "b AS reporter",
        "ancestor AS escalate_to",
        "a_steps AS assignee_steps",
        "b_steps AS reporter_steps",
    )
