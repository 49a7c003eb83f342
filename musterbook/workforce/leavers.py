"""Reports on terminations and deleted accounts."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from musterbook.functions.accounts import DELETED, DISABLED, DEPARTURE_DATE
from musterbook.functions.dates import calendar_age
from musterbook.functions.sql import date_literal
from musterbook.workforce.headcount import count_accounts_by


def recent_terminations(mirror: DataFrame, as_of: date, months: int = 1) -> DataFrame:
    """Return deleted, disabled employee accounts last changed within ``months`` of ``as_of``.

    An employee account is one with a given name and a country. The lookback window is relative to
    ``as_of`` and has no upper bound.
    """
    return mirror.filter(
        f"""{DELETED} AND {DISABLED} AND givenname IS NOT NULL AND country IS NOT NULL
            AND changed > add_months({date_literal(as_of)}, {-months})"""
    )


def terminations_by_country(mirror: DataFrame, as_of: date) -> DataFrame:
    """Count the last month's terminations per country, sorted by descending count."""
    return count_accounts_by(recent_terminations(mirror, as_of), "country")


def terminations_detail(mirror: DataFrame, as_of: date) -> DataFrame:
    """List the last month's terminations by location and name, with account age on ``as_of``."""
    years, months, days = calendar_age("created", date_literal(as_of))
    return (
        recent_terminations(mirror, as_of)
        .selectExpr(
            "username",
            "title",
            "country",
            "locale",
            "changed",
            "givenname",
            "department",
            "region",
            f"{years} AS age_years",
            f"{months} AS age_months",
            f"{days} AS age_days",
        )
        .orderBy("country", asc_nulls_last("locale"), "givenname", "username")
    )


def departures(mirror: DataFrame) -> DataFrame:
    """Return deleted accounts with their departure date as ``left_on``."""
    return mirror.filter(DELETED).selectExpr("*", f"{DEPARTURE_DATE} AS left_on")


def former_accounts(
    mirror: DataFrame,
    users: DataFrame,
    usernames: DataFrame | Collection[str] | None = None,
) -> DataFrame:
    """Return the last known details of deleted accounts, flagging those still in the tracker.

    ``usernames`` optionally filters the result. It can be a small collection of usernames or a
    DataFrame with a ``username`` column.
    """
    if isinstance(usernames, DataFrame):
        mirror = mirror.join(
            usernames.select("username").distinct(), "username", "semi"
        )
    elif usernames is not None:
        mirror = mirror.filter(col("username").isin(*usernames))
    logins = users.selectExpr("user_name AS username", "true AS in_tracker").distinct()
    return (
        departures(mirror)
        .join(logins, "username", "left")
        .selectExpr(
            "username",
            "name",
            "mail",
            "title",
            "department",
            "company",
            "office",
            "country",
            "manager",
            "created",
            "left_on",
            "in_tracker IS TRUE AS in_tracker",
        )
    )
