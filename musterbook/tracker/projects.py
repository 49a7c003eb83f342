"""Project health, backlog and resolution time reports. Secured issues are excluded."""

from datetime import date

from pyspark.sql import DataFrame

from musterbook.functions.dates import month_of
from musterbook.functions.sql import date_literal, exprs
from musterbook.functions.tracker import OPEN, RESOLUTION_HOURS, VISIBLE, past_due
from musterbook.operators.ordered import exact_median
from musterbook.operators.series import running_balance
from musterbook.tracker.views import catalog_of

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def _with_resolution_hours(issues: DataFrame) -> DataFrame:
    resolved_issues = issues.filter(f"{VISIBLE} AND resolutiondate >= created")
    return resolved_issues.selectExpr("*", f"{RESOLUTION_HOURS} AS hours")


def project_health(issues: DataFrame, catalog: DataFrame, as_of: date) -> DataFrame:
    """Return open, overdue and unassigned counts and exact median resolution time per project."""
    conditions = {
        "issues": "true",
        "open_issues": OPEN,
        "overdue": f"{OPEN} AND {past_due(as_of)}",
        "unassigned": f"{OPEN} AND assignee IS NULL",
    }
    issue_counts = (
        issues.filter(VISIBLE)
        .groupBy("project")
        .agg(
            *exprs(
                *(
                    f"count_if({condition}) AS {name}"
                    for name, condition in conditions.items()
                )
            )
        )
    )
    return (
        catalog_of(catalog, "project")
        .selectExpr("id AS project", "label AS pkey")
        .join(issue_counts, "project", "left")
        .join(
            exact_median(_with_resolution_hours(issues), "project", "hours"),
            "project",
            "left",
        )
        .selectExpr(
            "project",
            "pkey",
            *(f"coalesce({name}, 0) AS {name}" for name in conditions),
            "median AS median_hours",
        )
    )


def project_backlog_monthly(issues: DataFrame, as_of: date) -> DataFrame:
    """Count opened, resolved and outstanding issues per project and month.

    The series runs through the month of ``as_of``. Only the resolution date determines whether an
    issue is resolved; if it precedes the creation date, it is clamped to the creation date.
    """
    resolved_at_expr = "if(resolutiondate < created, created, resolutiondate)"
    intervals = issues.filter(f"{VISIBLE} AND created IS NOT NULL").selectExpr(
        "project",
        f"{month_of('created')} AS first_period",
        f"{month_of(resolved_at_expr)} AS last_period",
    )
    return running_balance(
        intervals, ["project"], "month", month_of(date_literal(as_of))
    ).selectExpr(
        "project",
        "period AS month",
        "started AS opened",
        "ended AS resolved",
        "balance AS backlog",
    )


def approx_resolution_quantiles(issues: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 resolution hours per issue type and priority."""
    quantiles_expr = f"percentile_approx(hours, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS quantiles"
    return (
        _with_resolution_hours(issues)
        .groupBy("issuetype", "priority")
        .agg(*exprs("count(*) AS issues", quantiles_expr))
        .selectExpr(
            "issuetype",
            "priority",
            "issues",
            "quantiles[0] AS p50_hours",
            "quantiles[1] AS p90_hours",
            "quantiles[2] AS p99_hours",
        )
    )
