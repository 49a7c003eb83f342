"""Reporting lines and team sizes."""

from pyspark.sql import DataFrame

from musterbook.functions.accounts import LIVE
from musterbook.functions.sql import exprs
from musterbook.operators.chains import find_ancestor_paths
from musterbook.operators.joins import lookup_join
from musterbook.operators.trees import aggregate_subtrees


def build_manager_edges(accounts: DataFrame, *columns: str) -> DataFrame:
    """Return account-to-manager edges as ``(node, parent)``, plus extra columns or expressions."""
    return accounts.selectExpr("username AS node", "manager AS parent", *columns)


def build_reporting_lines(mirror: DataFrame, *columns: str) -> DataFrame:
    """Return each live ``username``, its ``line`` (itself, then its managers) and ``columns``."""
    reporting_lines = find_ancestor_paths(
        build_manager_edges(mirror.filter(LIVE), *columns)
    )
    return reporting_lines.withColumnRenamed("node", "username")


def _with_ancestors(reporting_lines: DataFrame) -> DataFrame:
    return reporting_lines.selectExpr(
        "*", "posexplode(line) AS (depth, ancestor)"
    ).filter("depth > 0")


def org_chart(mirror: DataFrame) -> DataFrame:
    """Return ``(username, ancestor, depth)`` for every direct and indirect manager."""
    return _with_ancestors(build_reporting_lines(mirror)).select(
        "username", "ancestor", "depth"
    )


def org_paths(mirror: DataFrame) -> DataFrame:
    """Return each live account's top-down management path and the reason its chain ends."""
    non_live_accounts = mirror.filter(f"{LIVE} IS NOT TRUE").selectExpr(
        "username AS beyond", "true AS not_live"
    )
    return lookup_join(
        build_reporting_lines(mirror), non_live_accounts, "beyond"
    ).selectExpr(
        "username",
        "element_at(line, -1) AS top",
        "size(line) - 1 AS depth",
        "reverse(line) AS path",
        """CASE
               WHEN beyond IS NULL THEN 'root'
               WHEN not_live THEN 'not_live'
               WHEN array_contains(line, beyond) THEN 'loop'
               ELSE 'unknown'
           END AS ending""",
    )


def org_team_sizes(mirror: DataFrame) -> DataFrame:
    """Count each manager's direct, total and active reports, and the levels below them."""
    edges = build_manager_edges(
        mirror.filter(LIVE), "1L AS people", "if(is_active, 1L, 0L) AS working"
    )
    direct_reports = (
        edges.filter("parent != node").groupBy(*exprs("parent AS node")).count()
    )
    managers = direct_reports.join(edges.selectExpr("node", "working AS works"), "node")
    team_totals = aggregate_subtrees(edges, ["people", "working"], heights=True)
    return managers.join(team_totals, "node").selectExpr(
        "node AS username",
        "count AS direct_reports",
        "people - 1 AS total_reports",
        "working - works AS working_reports",
        "height AS levels",
    )
