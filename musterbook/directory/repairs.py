"""Mirror repairs that syncs do not perform. They never insert accounts or increment counters."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from musterbook.directory.entries import latest_entries, valid_entries
from musterbook.directory.mirror import get_snapshot_usernames
from musterbook.functions.entries import ATTRIBUTES, ENTRY_RANK, text_columns
from musterbook.functions.sql import exprs


def reconcile_deletions(mirror: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Mark accounts in the snapshot as live, and soft-delete missing ones of unknown state."""
    snapshot_usernames = (
        get_snapshot_usernames(snapshot)
        .filter("username != ''")
        .selectExpr("*", "true AS listed")
    )
    is_deleted = """CASE WHEN listed THEN false
                    WHEN username != '' THEN coalesce(is_deleted, true)
                    ELSE is_deleted END"""
    updates = {
        "is_deleted": expr(is_deleted),
        "deleted": expr("if(listed, NULL, deleted)"),
    }
    return (
        mirror.join(snapshot_usernames, "username", "left")
        .withColumns(updates)
        .drop("listed")
    )


def clear_dropped_values(
    mirror: DataFrame, snapshot: DataFrame, mapping: Mapping[str, str] = ATTRIBUTES
) -> DataFrame:
    """Null out text columns that are absent from the account's latest valid snapshot entry."""
    columns = text_columns(mapping)
    # Use a bitmask so that only one bit per column is shuffled for each entry.
    null_mask = " + ".join(
        f"if({name} IS NULL, {1 << bit}L, 0)" for bit, name in enumerate(columns)
    )
    entries = valid_entries(snapshot, mapping).withColumn("absent", expr(null_mask))
    bits = {name: bit for bit, name in enumerate(columns)} | {
        "manager": columns.index("managerdn")
    }
    updates = {
        name: expr(f"if(getbit(absent, {bits[name]}) = 1, NULL, {name})")
        for name in bits
    }
    latest = latest_entries(entries, ["absent"])
    return mirror.join(latest, "username", "left").withColumns(updates).drop("absent")


def backfill(
    mirror: DataFrame, sources: Sequence[DataFrame], mapping: Mapping[str, str]
) -> DataFrame:
    """Backfill each column in ``mapping`` from the latest valid entry that has its attribute.

    Earlier tables in ``sources`` take precedence over later ones, regardless of entry age. If no
    entry has the attribute, the stored value is kept.
    """
    if not mapping:
        return mirror
    entries = reduce(
        DataFrame.union,
        (
            valid_entries(source, mapping).selectExpr(
                "username",
                f"struct({-index} AS origin, {ENTRY_RANK} AS entry) AS rank",
                *mapping,
            )
            for index, source in enumerate(sources)
        ),
    )
    agg_exprs = (
        f"max_by({name}, if({name} IS NULL, NULL, rank)) AS {name}" for name in mapping
    )
    latest = entries.groupBy("username").agg(
        *exprs(f"struct({', '.join(agg_exprs)}) AS found")
    )
    updates = {name: coalesce(f"found.{name}", name) for name in mapping}
    return mirror.join(latest, "username", "left").withColumns(updates).drop("found")
