"""Read-only audits that compare the mirror with the directory or an earlier mirror version."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from musterbook.directory.changes import directory_changes
from musterbook.directory.entries import latest_entries, valid_entries
from musterbook.directory.mirror import missing_accounts, find_new_accounts
from musterbook.functions.accounts import DELETED
from musterbook.functions.entries import (
    ATTRIBUTES,
    USERNAME,
    raw_attribute,
    text_columns,
)
from musterbook.operators.constraints import find_constraint_violations
from musterbook.schemas import MIRROR_SCHEMA
from musterbook.workspace import materialize

# Predicate templates that compare a column between the stored row and the incoming (seen) row.
_DIFFERS = "seen.{0} IS DISTINCT FROM stored.{0}"
_OVERWRITTEN = "seen.{0} IS NOT NULL AND " + _DIFFERS
_DROPPED = "seen.{0} IS NULL AND stored.{0} IS NOT NULL"

# Bookkeeping columns that change on every sync, even if the account itself is unchanged.
_ROUTINE_COLUMNS = ("counter", "gravatar_check_date")


def preview_sync(
    mirror: DataFrame,
    feed: DataFrame,
    snapshot: DataFrame,
    mapping: Mapping[str, str] = ATTRIBUTES,
) -> DataFrame:
    """Return the inserts, column-level updates and deletes that an incremental sync would apply."""
    compare_columns = (*text_columns(mapping), "is_active")
    pending_df = directory_changes(feed, mirror, mapping=mapping)
    accounts_df = materialize(latest_entries(pending_df, compare_columns))
    column_diffs_expr = _explode_column_diffs(_OVERWRITTEN, compare_columns)
    updates_df = _join_on_username(mirror, accounts_df).selectExpr(
        "username", "'update' AS action", column_diffs_expr
    )
    inserts_df = find_new_accounts(mirror, accounts_df)
    deletes_df = missing_accounts(mirror.unionByName(inserts_df), snapshot)
    row_changes_df = inserts_df.selectExpr(
        "username", "'insert' AS action"
    ).unionByName(deletes_df.selectExpr("username", "'delete' AS action"))
    return updates_df.unionByName(row_changes_df, allowMissingColumns=True)


def detect_mirror_drift(
    mirror: DataFrame, snapshot: DataFrame, mapping: Mapping[str, str] = ATTRIBUTES
) -> DataFrame:
    """Find accounts that differ from the full snapshot in ways an incremental sync cannot repair.

    ``differing`` lists columns that missed an update, ``stale`` lists columns whose value was
    removed from the directory, and ``returned`` flags soft-deleted accounts in the snapshot.
    """
    compare_columns = sorted(text_columns(mapping))

    def build_matching_columns_expr(condition: str) -> str:
        name_exprs = (
            f"if({condition.format(name)}, '{name}', NULL)" for name in compare_columns
        )
        return f"array_compact(array({', '.join(name_exprs)}))"

    return (
        _join_on_username(
            mirror, latest_entries(valid_entries(snapshot, mapping), compare_columns)
        )
        .selectExpr(
            "username",
            f"{DELETED} IS TRUE AS returned",
            f"{build_matching_columns_expr(_OVERWRITTEN)} AS differing",
            f"{build_matching_columns_expr(_DROPPED)} AS stale",
        )
        .filter("returned OR size(differing) > 0 OR size(stale) > 0")
    )


def diff_mirrors(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return column-level inserts and updates between two mirror versions, as string values."""
    compare_columns = [
        name for name in MIRROR_SCHEMA if name not in ("username", *_ROUTINE_COLUMNS)
    ]
    return _join_on_username(
        before.selectExpr("*", "true AS known"), after, "right"
    ).selectExpr(
        "username",
        "if(known, 'update', 'insert') AS action",
        _explode_column_diffs(_DIFFERS, compare_columns),
    )


def find_snapshot_violations(snapshot: DataFrame) -> DataFrame:
    """Find duplicate usernames and missing usernames or control values in a raw snapshot."""
    staged_df = snapshot.selectExpr(
        f"{USERNAME} AS username", f"{raw_attribute('useraccountcontrol')} AS control"
    )
    return find_constraint_violations(staged_df, "username", ["username", "control"])


def _join_on_username(
    mirror: DataFrame, accounts: DataFrame, how: str = "inner"
) -> DataFrame:
    return mirror.alias("stored").join(accounts.alias("seen"), "username", how)


def _explode_column_diffs(condition: str, columns: Iterable[str]) -> str:
    """Build SQL that emits ``(column_name, old_value, new_value)`` for each matching column."""
    diff_exprs = (f"""if({condition.format(name)},
               struct('{name}' AS column_name,
                      string(stored.{name}) AS old_value,
                      string(seen.{name}) AS new_value),
               NULL)""" for name in columns)
    return f"inline(array_compact(array({', '.join(diff_exprs)})))"
