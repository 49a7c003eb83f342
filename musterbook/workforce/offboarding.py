"""Offboarding lag: how long it takes to revoke a leaver's access."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from musterbook.directory.entries import filter_dated_entries
from musterbook.functions.accounts import DELETED, DISABLED
from musterbook.functions.entries import ENTRY_RANK


def offboarding_lag(
    mirror: DataFrame, feed: DataFrame, records: DataFrame
) -> DataFrame:
    """Return each deleted account's last activity, disable and removal dates, with lags in days.

    Activity comes from the tracker, whose logins are matched case-insensitively. The disable date
    is the start of the trailing run of consecutive disabled entries in the account's feed, up to
    the removal date. If there is no such run, a disabled account falls back to its last change
    date in the mirror.
    """
    leavers = mirror.filter(DELETED).selectExpr(
        "username",
        "lower(username) AS login",
        "deleted AS removed_on",
        f"if({DISABLED}, changed, NULL) AS by_mirror",
    )
    last_activity = records.groupBy(expr("lower(author) AS login")).agg(
        expr("CAST(max(created) AS DATE) AS last_activity")
    )
    return (
        leavers.join(_get_final_disable_dates(feed, leavers), "username", "left")
        .join(last_activity, "login", "left")
        .selectExpr(
            "username",
            "last_activity",
            "coalesce(by_feed, by_mirror) AS disabled_on",
            "nvl2(by_feed, 'feed', nvl2(by_mirror, 'mirror', NULL)) AS disabled_source",
            "removed_on",
            "datediff(disabled_on, last_activity) AS activity_to_disable_days",
            "datediff(removed_on, disabled_on) AS disable_to_removal_days",
            "datediff(removed_on, last_activity) AS activity_to_removal_days",
        )
    )


def _get_final_disable_dates(feed: DataFrame, leavers: DataFrame) -> DataFrame:
    """Return each leaver's first day that ends disabled, on or after their last enabled entry.

    Entries are aggregated by day first, so even a very active account has at most one row per day.
    """
    daily_status = filter_dated_entries(feed).groupBy("username", "changed")
    daily_status = daily_status.agg(
        expr("bool_or(is_active) AS was_enabled"),
        expr(f"max_by(is_active, {ENTRY_RANK}) AS ends_enabled"),
    )
    last_enabled_expr = (
        "max(if(was_enabled, changed, NULL)) OVER (PARTITION BY username)"
    )
    return (
        daily_status.join(leavers, "username")
        .filter("(changed > removed_on) IS NOT TRUE")
        .withColumn("last_enabled", expr(last_enabled_expr))
        .filter("NOT ends_enabled AND (changed < last_enabled) IS NOT TRUE")
        .groupBy("username")
        .agg(expr("min(changed) AS by_feed"))
    )
