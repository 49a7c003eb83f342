"""Detect informal teams as communities in the issue handoff graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from musterbook.functions.accounts import LIVE
from musterbook.functions.sql import exprs
from musterbook.functions.tracker import VISIBLE
from musterbook.operators.communities import communities, with_communities
from musterbook.operators.joins import lookup_join
from musterbook.workspace import materialize


def handoffs(issues: DataFrame, mirror: DataFrame) -> DataFrame:
    """Return ``(node, peer, handoffs)`` issue counts between live accounts, in both directions."""
    pairs = issues.filter(f"{VISIBLE} AND reporter != assignee").groupBy(
        *exprs(
            "least(reporter, assignee) AS one", "greatest(reporter, assignee) AS other"
        )
    )
    pairs = pairs.agg(expr("count(*) AS handoffs"))
    for endpoint in ("one", "other"):
        pairs = lookup_join(
            pairs,
            mirror.filter(LIVE).selectExpr(f"username AS {endpoint}"),
            endpoint,
            how="semi",
        )
    return pairs.selectExpr(
        "stack(2, one, other, other, one) AS (node, peer)", "handoffs"
    )


def informal_teams(issues: DataFrame, mirror: DataFrame) -> DataFrame:
    """Assign each live account with handoffs to a team, and compare teams with departments.

    A team is labelled by its minimum username. ``team_handoffs`` counts the account's ``handoffs``
    within its team. ``department_share`` is the fraction of the team in its most common
    department, ``team_department``; ``outside_department`` flags the remaining members.
    """
    edges = materialize(handoffs(issues, mirror))
    members = communities(edges.withColumnRenamed("handoffs", "weight"))
    member_departments = members.join(
        mirror.selectExpr("username AS node", "department"), "node"
    )
    member_stats = member_departments.join(_count_handoffs(edges, members), "node")
    return lookup_join(
        member_stats, _build_team_profiles(member_departments), "community"
    ).selectExpr(
        "node AS username",
        "department",
        "team",
        "team_size",
        "handoffs",
        "team_handoffs",
        "team_department",
        "department_share",
        "department IS DISTINCT FROM team_department AS outside_department",
    )


def _count_handoffs(edges: DataFrame, members: DataFrame) -> DataFrame:
    team_handoffs_sql = (
        "sum(if(node_community = peer_community, handoffs, 0)) AS team_handoffs"
    )
    per_account = with_communities(edges, members).groupBy("node")
    return per_account.agg(*exprs("sum(handoffs) AS handoffs", team_handoffs_sql))


def _build_team_profiles(member_departments: DataFrame) -> DataFrame:
    per_department = member_departments.groupBy("community", "department").agg(
        *exprs("count(*) AS people", "min(node) AS first")
    )
    department_sort_key = "struct(-people, department IS NULL, department)"
    return per_department.groupBy("community").agg(
        *exprs(
            "min(first) AS team",
            "sum(people) AS team_size",
            f"min_by(department, {department_sort_key}) AS team_department",
            "max(people) / sum(people) AS department_share",
        )
    )
