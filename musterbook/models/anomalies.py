"""Anomaly detection for directory changes.

Three baselines are estimated from the feed itself: which attributes change together, how often
enabled accounts belong to leavers, and how many accounts change per hour. Each gives an entry a
surprisal score, the negative base-10 logarithm of its probability.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, when

from musterbook.directory.entries import filter_dated_entries
from musterbook.directory.history import with_previous_values
from musterbook.functions.entries import ENTRY_ORDER, parse_ldap_timestamp
from musterbook.operators.joins import lookup_join
from musterbook.workforce.leavers import departures
from musterbook.workspace import materialize

MONITORED_COLUMNS = (
    "company",
    "country",
    "department",
    "distinguishedname",
    "is_active",
    "mail",
    "managerdn",
    "mobile",
    "name",
    "office",
    "title",
    "vp",
)

# Reason -> minimum score that flags an entry. A feed spans thousands of hours, each a potential
# false positive, so bursts need a much higher threshold than individual entries.
THRESHOLDS = {"rare_edit": 2.0, "enabled_after_leaving": 1.0, "burst": 6.0}


def unusual_directory_changes(feed: DataFrame, mirror: DataFrame) -> DataFrame:
    """Return flagged entries with their ``edited`` columns, total ``surprise`` and ``reasons``."""
    features = materialize(_build_entry_features(feed, mirror))
    # Safe to broadcast: one row per subset of the monitored columns, so at most 4,096.
    scored = features.join(broadcast(_score_rare_edits(features)), "edited")
    scored = scored.withColumn(
        "enabled_after_leaving", _score_enabled_after_leaving(features)
    )
    scored = lookup_join(scored, _score_bursts(features), "changed", "hour").fillna(
        0.0, list(THRESHOLDS)
    )
    reasons_sql = ", ".join(
        f"if({name} >= {threshold}, '{name}', NULL)"
        for name, threshold in THRESHOLDS.items()
    )
    return scored.selectExpr(
        "seq",
        "username",
        "changed AS change_day",
        "changed_at",
        "edited",
        "is_active",
        f"round({' + '.join(THRESHOLDS)}, 3) AS surprise",
        f"array_compact(array({reasons_sql})) AS reasons",
    ).filter("size(reasons) > 0")


def _build_entry_features(feed: DataFrame, mirror: DataFrame) -> DataFrame:
    entries = filter_dated_entries(feed).selectExpr(
        "username", *ENTRY_ORDER, "changed", *MONITORED_COLUMNS
    )
    edited_sql = ", ".join(
        f"if({name} != previous_{name}, '{name}', NULL)" for name in MONITORED_COLUMNS
    )
    edits = with_previous_values(entries.distinct(), *MONITORED_COLUMNS).selectExpr(
        "seq",
        "username",
        "changed",
        "is_active",
        f"{parse_ldap_timestamp('when_changed')} AS changed_at",
        f"array_compact(array({edited_sql})) AS edited",
    )
    return lookup_join(
        edits, departures(mirror).select("username", "left_on"), "username"
    ).selectExpr(
        *edits.columns,
        "hour(changed_at) AS hour",
        "(changed > left_on) IS TRUE AS after_leaving",
    )


def _score_rare_edits(features: DataFrame) -> DataFrame:
    """Score each set of edited columns by the share of entries whose set is at least as rare."""
    # The unpartitioned windows process only one row per subset of the monitored columns.
    return (
        features.groupBy("edited")
        .count()
        .selectExpr(
            "edited",
            "log10(sum(count) OVER () / sum(count) OVER (ORDER BY count)) AS rare_edit",
        )
    )


def _score_enabled_after_leaving(features: DataFrame) -> Column:
    """Score enabled entries dated after departure by their rarity among all enabled entries."""
    surprisal = features.filter("is_active").selectExpr(
        "log10(try_divide(count(*), count_if(after_leaving)))"
    )
    return when(expr("is_active AND after_leaving"), surprisal.scalar())


def _score_bursts(features: DataFrame) -> DataFrame:
    """Score hours with more changed accounts than expected, using a Poisson tail bound.

    The expected count is the daily volume times that hour's average share of a day. Days are
    weighted equally in the average, so a burst has little effect on its own baseline.
    """
    hourly_counts = (
        features.filter("hour IS NOT NULL")
        .groupBy("changed", "hour")
        .agg(expr("count(DISTINCT username) AS seen"))
        .selectExpr("*", "sum(seen) OVER (PARTITION BY changed) AS that_day")
    )
    expected_sql = "that_day * sum(seen / that_day) OVER (PARTITION BY hour) / days"
    surprisal_sql = "(seen * ln(seen / expected) - seen + expected) / ln(10)"
    return (
        hourly_counts.withColumn(
            "days", hourly_counts.selectExpr("count(DISTINCT changed)").scalar()
        )
        .selectExpr("*", f"{expected_sql} AS expected")
        .filter("seen > expected")
        .selectExpr("changed", "hour", f"{surprisal_sql} AS burst")
    )
