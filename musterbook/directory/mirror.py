"""Account mirror updates. Rows are inserted, updated and soft-deleted, but never removed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.functions.accounts import LIVE
from musterbook.functions.entries import SYNCED_COLUMNS
from musterbook.functions.sql import date_literal
from musterbook.schemas import MIRROR_SCHEMA, get_metadata_columns
from musterbook.workspace import materialize

_DEFAULTS = {"is_deleted": "false", "counter": "0"}

# An empty username cannot be looked up in a snapshot, so it is never treated as missing.
_TRACKED = f"({LIVE} AND username != '')"


class EmptySnapshotError(ValueError):
    """Raised when the snapshot has no rows, which would mark every account as deleted."""


class TruncatedSnapshotError(ValueError):
    """Raised when the snapshot is missing an implausibly large fraction of live accounts."""


def conform_to_mirror_schema(accounts: DataFrame) -> DataFrame:
    """Select the mirror columns in schema order, filling missing ones with a default or null."""
    input_columns = set(accounts.columns)
    return accounts.selectExpr(
        *(
            (
                name
                if name in input_columns
                else f"CAST({_DEFAULTS.get(name, 'NULL')} AS {dtype}) AS {name}"
            )
            for name, dtype in MIRROR_SCHEMA.items()
        ),
        *get_metadata_columns(accounts.columns),
    )


def find_new_accounts(mirror: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the accounts not yet in the mirror, conformed to the mirror schema."""
    # With few accounts, a semi join first is cheaper than an anti join against the large mirror.
    existing = mirror.select("username").join(accounts, "username", "semi")
    return conform_to_mirror_schema(accounts.join(existing, "username", "anti"))


def upsert_accounts(
    mirror: DataFrame, accounts: DataFrame, columns: Sequence[str] = SYNCED_COLUMNS
) -> DataFrame:
    """Upsert ``columns`` from ``accounts`` (one row per username) into the mirror.

    Non-null values, including empty strings, overwrite stored values; nulls leave them unchanged.
    ``counter`` tracks how often an account was seen after the first time, changed or not. Each row
    counts once unless a ``sightings`` column gives the count. Deleted accounts stay deleted.

    ``accounts`` is materialized first so that Spark can broadcast it if it is small, which avoids
    shuffling the mirror. Prefer ``apply_changes`` for a bucketed mirror.
    """
    if "sightings" not in accounts.columns:
        accounts = accounts.selectExpr("*", "1L AS sightings")
    accounts = materialize(accounts)
    merge_exprs = {
        "counter": "counter + coalesce(sightings, 0)",
        **{name: f"coalesce(seen.{name}, stored.{name})" for name in columns},
    }
    updated = (
        mirror.alias("stored")
        .join(accounts.alias("seen"), "username", "left")
        .selectExpr(
            *(
                f"{merge_exprs.get(name, f'stored.{name}')} AS {name}"
                for name in mirror.columns
            )
        )
    )
    inserted = find_new_accounts(
        mirror, accounts.selectExpr("*", "sightings - 1 AS counter")
    )
    return updated.unionByName(inserted, allowMissingColumns=True)


def apply_changes(mirror: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a change set (one row per username) to the mirror or a subset of its columns.

    Non-null values overwrite stored values, nulls leave them unchanged, and ``sightings`` is added
    to the counter. New usernames are inserted as live accounts. Columns found only in ``changes``
    are passed through. This uses a single join, so a bucketed mirror is not shuffled.
    """
    sightings = "coalesce(sightings, 0)" if "sightings" in changes.columns else "0"
    base_exprs = {
        "username": "username",
        "is_deleted": "if(_is_stored, stored.is_deleted, false)",
        "counter": f"if(_is_stored, stored.counter + {sightings}, greatest({sightings} - 1, 0))",
    }
    merge_exprs = {
        name: base_exprs.get(name, f"stored.{name}") for name in mirror.columns
    }
    for name in changes.drop("username", "sightings").columns:
        merge_exprs[name] = f"coalesce(change.{name}, {merge_exprs.get(name, 'NULL')})"
    stored = mirror.selectExpr("*", "true AS _is_stored").alias("stored")
    joined = stored.join(changes.alias("change"), "username", "full")
    return joined.selectExpr(
        *(f"{expr} AS {name}" for name, expr in merge_exprs.items())
    )


def get_live_usernames(mirror: DataFrame) -> DataFrame:
    """Return the live, non-empty usernames that a snapshot is expected to contain."""
    return mirror.filter(_TRACKED).select("username")


def missing_accounts(mirror: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the live usernames that are missing from the snapshot."""
    return get_live_usernames(mirror).join(
        get_snapshot_usernames(snapshot), "username", "anti"
    )


def require_non_empty_snapshot(snapshot: DataFrame) -> None:
    """Raise if the snapshot is empty, which means a failed export, not an empty directory."""
    if snapshot.isEmpty():
        raise EmptySnapshotError(
            "the directory snapshot is empty; no account was marked deleted"
        )


def require_coverage(
    mirror: DataFrame, snapshot: DataFrame, max_missing: float
) -> None:
    """Raise if the fraction of live accounts missing from the snapshot exceeds ``max_missing``.

    Syncs never revert a deletion, so a truncated export must be rejected before it is applied.
    """
    missing_count = missing_accounts(mirror, snapshot).count()
    live_count = get_live_usernames(mirror).count()
    if missing_count > max_missing * live_count:
        raise TruncatedSnapshotError(
            f"the directory snapshot lacks {missing_count} of {live_count} live accounts; none was marked"
        )


def soft_delete(mirror: DataFrame, snapshot: DataFrame, as_of: date) -> DataFrame:
    """Mark accounts missing from the snapshot as deleted on ``as_of``, preserving their data."""
    require_non_empty_snapshot(snapshot)
    is_missing = f"{_TRACKED} AND listed IS NULL"
    updates = {
        "is_deleted": F.expr(f"if({is_missing}, true, is_deleted)"),
        "deleted": F.expr(f"if({is_missing}, {date_literal(as_of)}, deleted)"),
    }
    snapshot_usernames = get_snapshot_usernames(snapshot).selectExpr(
        "username", "true AS listed"
    )
    return (
        mirror.join(snapshot_usernames, "username", "left")
        .withColumns(updates)
        .drop("listed")
    )


def get_snapshot_usernames(snapshot: DataFrame) -> DataFrame:
    """Return distinct snapshot usernames, reading only the key so that malformed rows count."""
    return snapshot.selectExpr("entry_key AS username").distinct()
