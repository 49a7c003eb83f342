"""Data quality checks for reporting lines that are broken or contradict directory attributes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from musterbook.functions.accounts import LIVE, LIVE_AND_ACTIVE
from musterbook.operators.chains import find_cycle_members, find_nearest_marked
from musterbook.operators.joins import lookup_join
from musterbook.org.chart import build_manager_edges


def manager_cycles(mirror: DataFrame) -> DataFrame:
    """Return live accounts that are their own direct or indirect manager, with their cycle."""
    edges = build_manager_edges(mirror.filter(LIVE))
    cycle_members = find_cycle_members(edges)
    cycle_sizes = cycle_members.groupBy("loop").agg(expr("int(count(*)) AS cycle_size"))
    return (
        lookup_join(cycle_members, cycle_sizes, "loop")
        .join(edges, "node")
        .selectExpr(
            "node AS username", "parent AS manager", "loop AS cycle_id", "cycle_size"
        )
    )


def acting_managers(mirror: DataFrame) -> DataFrame:
    """Find the nearest active manager for live accounts whose direct manager is inactive.

    The search traverses deleted and disabled accounts. An account is never its own acting manager.
    """
    nearest_active = find_nearest_marked(
        build_manager_edges(mirror, f"{LIVE_AND_ACTIVE} AS marked")
    )
    managed_accounts = mirror.filter(f"{LIVE} AND manager IS NOT NULL")
    return (
        lookup_join(
            managed_accounts,
            nearest_active.withColumnRenamed("node", "manager"),
            "manager",
        )
        .filter("steps IS DISTINCT FROM 0")
        .selectExpr(
            "username",
            "manager",
            "if(target != username, target, NULL) AS acting_manager",
            "if(target != username, steps + 1, NULL) AS steps",
        )
    )


def vp_mismatches(mirror: DataFrame) -> DataFrame:
    """Return live accounts whose recorded VP is not the nearest one in their reporting line.

    A VP (vice president) is any live account referenced by a live account's ``vp`` column.
    """
    live_accounts = mirror.filter(LIVE)
    vps = live_accounts.selectExpr("vp AS node", "true AS marked").distinct()
    nearest_vps = find_nearest_marked(
        build_manager_edges(live_accounts).join(vps, "node", "left")
    )
    return (
        live_accounts.join(
            nearest_vps.withColumnRenamed("node", "username"), "username"
        )
        .filter("vp IS DISTINCT FROM target")
        .selectExpr("username", "vp", "target AS expected_vp", "steps")
    )
