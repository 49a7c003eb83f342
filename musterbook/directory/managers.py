"""Resolve the manager distinguished names (DNs) stored in the directory to usernames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from musterbook.directory.mirror import apply_changes
from musterbook.functions.accounts import LIVE, LIVE_AND_ACTIVE
from musterbook.functions.sql import exprs
from musterbook.operators.joins import lookup_join
from musterbook.workspace import materialize

_MANAGER_LINK_COLUMNS = (
    "username",
    "distinguishedname",
    "managerdn",
    "is_deleted",
    "manager",
)
_LIVE_DN = f"if({LIVE}, distinguishedname, NULL)"


def manager_changes(mirror: DataFrame, fill_missing: bool = False) -> DataFrame:
    """Find accounts whose manager DN resolves to someone other than the stored manager.

    ``fill_missing`` also includes accounts with no stored manager. ``newmanager`` is the minimum
    username among the live accounts that match the manager DN.
    """
    return _resolve_manager_changes(mirror, mirror, fill_missing)


def compute_manager_updates(
    mirror: DataFrame, changes: DataFrame, was_resolved: bool
) -> DataFrame:
    """Return the ``(username, manager)`` updates needed after applying ``changes`` to the mirror.

    If ``was_resolved`` is true, the lookup is limited to accounts whose manager can change: those
    whose manager DN changed, and those whose manager DN gained or lost a matching live account.
    When few accounts are affected, finding them and their managers only requires mirror scans.
    """
    links_df = mirror.select(*_MANAGER_LINK_COLUMNS)
    changes = changes.select(
        *(name for name in _MANAGER_LINK_COLUMNS if name in changes.columns)
    )
    # Rows with only a username (e.g. from an avatar check) cannot affect manager links.
    changes = changes.dropna(thresh=2)
    to_resolve_df = candidates_df = apply_changes(links_df, changes)
    if was_resolved:
        changed_df = links_df.join(changes, "username", "semi")
        changed_df = changed_df.selectExpr(
            "*", f"{_LIVE_DN} AS held", "managerdn AS asked"
        )
        changed_df = materialize(apply_changes(changed_df, changes))
        # Unlike the outer join in ``apply_changes``, this anti join can broadcast, avoiding a sort.
        updated_links_df = links_df.join(changed_df, "username", "anti").union(
            changed_df.select(*_MANAGER_LINK_COLUMNS)
        )
        changed_dns_df = changed_df.filter(
            f"held IS DISTINCT FROM {_LIVE_DN}"
        ).selectExpr(f"explode(array(held, {_LIVE_DN})) AS managerdn")
        reassigned_df = changed_df.filter("asked IS DISTINCT FROM managerdn").select(
            *_MANAGER_LINK_COLUMNS
        )
        affected_df = lookup_join(
            updated_links_df, changed_dns_df.distinct(), "managerdn", how="semi"
        )
        to_resolve_df = materialize(reassigned_df.unionByName(affected_df).distinct())
        manager_dns_df = to_resolve_df.selectExpr(
            "managerdn AS distinguishedname"
        ).distinct()
        candidates_df = lookup_join(
            updated_links_df, manager_dns_df, "distinguishedname", how="semi"
        )
    return _resolve_manager_changes(to_resolve_df, candidates_df, True).selectExpr(
        "username", "newmanager AS manager"
    )


def resolve_managers(mirror: DataFrame, fill_missing: bool = True) -> DataFrame:
    """Update each account's manager, keeping the old value if the DN matches no live account."""
    changes_df = manager_changes(mirror, fill_missing).select("username", "newmanager")
    manager_expr = "coalesce(newmanager, manager) AS manager"
    return mirror.join(changes_df, "username", "left").selectExpr(
        *(manager_expr if name == "manager" else name for name in mirror.columns)
    )


def manager_link_audit(mirror: DataFrame) -> DataFrame:
    """Find live accounts whose manager DN does not resolve to exactly one other active account.

    The ``problem`` column gives the reason.
    """
    dn_counts_df = mirror.groupBy(expr("distinguishedname AS managerdn")).agg(
        *exprs(
            f"count_if({LIVE}) AS live_holders",
            f"count_if({LIVE_AND_ACTIVE}) AS working_holders",
        )
    )
    problem_expr = """CASE
        WHEN coalesce(managerdn, '') = '' THEN 'none_given'
        WHEN live_holders IS NULL THEN 'dangling'
        WHEN live_holders = 0 THEN 'not_live'
        WHEN live_holders > 1 THEN 'ambiguous'
        WHEN managerdn = distinguishedname THEN 'self'
        WHEN working_holders = 0 THEN 'disabled'
    END AS problem"""
    return (
        lookup_join(mirror.filter(LIVE), dn_counts_df, "managerdn")
        .selectExpr(
            "username",
            "managerdn",
            problem_expr,
            "coalesce(live_holders, 0) AS live_holders",
        )
        .filter("problem IS NOT NULL")
    )


def _resolve_manager_changes(
    accounts: DataFrame, candidates: DataFrame, fill_missing: bool
) -> DataFrame:
    manager_lookup_df = (
        candidates.filter(LIVE)
        .groupBy(expr("distinguishedname AS managerdn"))
        .agg(expr("min(username) AS newmanager"))
    )
    change_condition = (
        "manager IS DISTINCT FROM newmanager"
        if fill_missing
        else "manager != newmanager"
    )
    return (
        lookup_join(accounts, manager_lookup_df, "managerdn", how="inner")
        .filter(change_condition)
        .selectExpr("username", "manager AS oldmanager", "newmanager")
    )
