"""Workforce turnover: joiners, leavers, attrition and retention over time."""

from datetime import date

from pyspark.sql import DataFrame

from musterbook.functions.accounts import DELETED, HAS_KNOWN_LIFECYCLE, DEPARTURE_DATE
from musterbook.functions.dates import month_of
from musterbook.functions.sql import date_literal, exprs
from musterbook.operators.series import series_window, running_balance


def joiners_leavers(mirror: DataFrame) -> DataFrame:
    """Count accounts created and deleted per month, omitting months with neither."""
    hire_month = month_of("created")
    departure_month = f"if({DELETED}, {month_of(DEPARTURE_DATE)}, NULL)"
    return (
        mirror.selectExpr(
            f"stack(2, {hire_month}, true, {departure_month}, false) AS (month, joins)"
        )
        .filter("month IS NOT NULL")
        .groupBy("month")
        .agg(*exprs("count_if(joins) AS joined", "count_if(NOT joins) AS departed"))
        .selectExpr("*", "joined - departed AS net")
    )


def employment_spans(mirror: DataFrame, as_of: date) -> DataFrame:
    """Return accounts known to exist by ``as_of``, with ``left_on`` set if they had left by then.

    A departure date earlier than the creation date is clamped to the creation date.
    """
    cutoff = date_literal(as_of)
    left_on = f"if({DELETED} AND {DEPARTURE_DATE} <= {cutoff}, greatest({DEPARTURE_DATE}, created), NULL)"
    known_accounts = mirror.filter(f"created <= {cutoff} AND {HAS_KNOWN_LIFECYCLE}")
    return known_accounts.selectExpr("*", f"{left_on} AS left_on")


def monthly_attrition(mirror: DataFrame, as_of: date) -> DataFrame:
    """Compute month-end headcount and attrition (leavers / prior month's headcount) per region."""
    spans = employment_spans(mirror, as_of).selectExpr(
        "region",
        f"{month_of('created')} AS first_period",
        f"{month_of('left_on')} AS last_period",
    )
    return running_balance(
        spans, ["region"], "month", month_of(date_literal(as_of))
    ).selectExpr(
        "region",
        "period AS month",
        "started AS joined",
        "ended AS departed",
        "balance AS headcount",
        f"try_divide(ended, lag(balance) {series_window(['region'], 'period')}) AS attrition",
    )


def cohort_retention(mirror: DataFrame, as_of: date) -> DataFrame:
    """Compute year-end headcount and retention rate for each company and hire-year cohort."""
    cohort_keys = ["company", "hire_year"]
    spans = employment_spans(mirror, as_of).selectExpr(
        "company",
        "year(created) AS hire_year",
        "year(created) AS first_period",
        "year(left_on) AS last_period",
    )
    return (
        running_balance(spans, cohort_keys, "year", str(as_of.year))
        .selectExpr(
            *cohort_keys,
            "period AS calendar_year",
            f"sum(started) {series_window(cohort_keys, 'period')} AS hired",
            "balance AS remaining",
        )
        .selectExpr("*", "remaining / hired AS retention")
    )
