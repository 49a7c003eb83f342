"""Select the entries to apply in an incremental sync.

The watermark is the latest change date in the mirror. A sync reads entries on or after that date,
so entries from the watermark date are always reprocessed.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from musterbook.avatars.flags import check_is_due
from musterbook.directory.entries import filter_dated_entries, valid_entries
from musterbook.functions.accounts import LIVE
from musterbook.functions.entries import (
    ATTRIBUTES,
    ENTRY_RANK,
    EXPORT_DAY,
    format_ldap_midnight,
    synced_columns,
)
from musterbook.functions.sql import exprs
from musterbook.operators.joins import lookup_join
from musterbook.workspace import materialize

_AT_OR_AFTER_WATERMARK = "(watermark IS NULL OR changed >= watermark)"


def sync_watermark(mirror: DataFrame) -> DataFrame:
    """Return a single row with the latest change date and its LDAP timestamp ``bound``.

    Soft-deleted accounts are included.
    """
    max_changed_df = mirror.agg(expr("max(changed) AS max_changed"))
    return max_changed_df.selectExpr(
        "max_changed", f"{format_ldap_midnight('max_changed')} AS bound"
    )


def directory_changes(
    entries: DataFrame,
    mirror: DataFrame,
    full_sync: bool = False,
    mapping: Mapping[str, str] = ATTRIBUTES,
) -> DataFrame:
    """Return valid entries at or after the watermark.

    All valid entries are returned if ``full_sync`` is set or there is no watermark.
    """
    valid_df = valid_entries(entries, mapping)
    if full_sync:
        return valid_df
    watermark = sync_watermark(mirror).select("max_changed").scalar()
    return (
        valid_df.withColumn("watermark", watermark)
        .filter(_AT_OR_AFTER_WATERMARK)
        .drop("watermark")
    )


def with_daily_watermark(parsed_entries: DataFrame) -> DataFrame:
    """Add a ``watermark`` per ``export_day``: the latest change date across earlier export days."""
    daily_max_df = parsed_entries.groupBy("export_day").agg(
        expr("max(changed) AS latest")
    )
    watermarks_df = daily_max_df.selectExpr(
        "export_day",
        """max(latest) OVER (ORDER BY export_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS watermark""",
    )
    # Safe to broadcast: only two dates per calendar day, regardless of feed size.
    return parsed_entries.join(broadcast(watermarks_df), "export_day")


def replay_changes(
    feed: DataFrame, mirror: DataFrame, mapping: Mapping[str, str] = ATTRIBUTES
) -> DataFrame:
    """Replay one sync per export day and return each account's net change and ``sightings`` count.

    A run can only advance the watermark to the latest change it reads, so all daily watermarks can
    be precomputed. This allows a single merge instead of one mirror rewrite per day.
    """
    columns = synced_columns(mapping)
    pending_df = directory_changes(feed, mirror, mapping=mapping)
    pending_df = pending_df.selectExpr("*", f"{EXPORT_DAY} AS export_day")
    daily_changes_df = (
        with_daily_watermark(pending_df)
        .filter(_AT_OR_AFTER_WATERMARK)
        .groupBy("username", "export_day")
        .agg(expr(f"max_by(struct({', '.join(columns)}), {ENTRY_RANK}) AS entry"))
    )
    last_non_null_exprs = (
        f"max_by(entry.{name}, if(entry.{name} IS NULL, NULL, export_day)) AS {name}"
        for name in columns
    )
    return daily_changes_df.groupBy("username").agg(
        *exprs(*last_non_null_exprs, "count(*) AS sightings")
    )


def late_changes(feed: DataFrame) -> DataFrame:
    """Find late-arriving entries that a daily sync misses.

    An entry is ``superseded`` if a newer entry for the same account arrived on time.
    """
    dated_df = filter_dated_entries(feed).selectExpr(
        "seq", "username", "when_changed", "changed", f"{EXPORT_DAY} AS export_day"
    )
    entries_df = with_daily_watermark(materialize(dated_df))
    on_time_df = entries_df.filter(_AT_OR_AFTER_WATERMARK)
    latest_df = on_time_df.groupBy("username").agg(
        expr(f"max({ENTRY_RANK}) AS newest_on_time")
    )
    return lookup_join(
        entries_df.filter("changed < watermark").distinct(), latest_df, "username"
    ).selectExpr(
        "seq",
        "username",
        "changed AS change_day",
        "watermark",
        f"(newest_on_time > {ENTRY_RANK}) IS TRUE AS superseded",
    )


def sync_status(mirror: DataFrame, feed: DataFrame, as_of: date) -> DataFrame:
    """Return a single row with the next sync's watermark, backlog and avatar check status."""
    pending = directory_changes(feed, mirror).groupBy("username")
    pending = pending.agg(expr("count(DISTINCT seq) AS pending"))
    return (
        mirror.selectExpr("*", "true AS stored")
        .join(pending, "username", "full")
        .selectExpr(
            "max(changed) AS max_changed",
            f"{format_ldap_midnight('max(changed)')} AS bound",
            "coalesce(sum(pending), 0) AS pending_entries",
            "count(pending) AS pending_accounts",
            "count_if(stored IS NULL) AS new_accounts",
            f"count_if({LIVE} AND username != '') AS live_accounts",
            "max(gravatar_check_date) AS last_avatar_check",
            f"{check_is_due('max(gravatar_check_date)', as_of)} AS avatar_check_due",
        )
    )
