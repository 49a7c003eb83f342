"""Tracker activity by department and over time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from musterbook.directory.entries import filter_dated_entries
from musterbook.functions.dates import month_of
from musterbook.functions.entries import ENTRY_RANK
from musterbook.functions.sketches import distinct_sketch
from musterbook.functions.sql import exprs
from musterbook.functions.tracker import OPEN, RESOLUTION_HOURS, VISIBLE
from musterbook.operators.joins import as_of_join, lookup_join


def department_issue_flow(issues: DataFrame, mirror: DataFrame) -> DataFrame:
    """Return issue counts and mean resolution hours by reporter and assignee department."""
    issue_flow = issues.filter(VISIBLE).selectExpr(
        "reporter", "assignee", f"{OPEN} AS is_open", f"{RESOLUTION_HOURS} AS hours"
    )
    for user_col, dept_col in (
        ("reporter", "from_department"),
        ("assignee", "to_department"),
    ):
        issue_flow = lookup_join(
            issue_flow,
            mirror.selectExpr(f"username AS {user_col}", f"department AS {dept_col}"),
            user_col,
        )
    return issue_flow.groupBy("from_department", "to_department").agg(
        *exprs(
            "count(*) AS issues",
            "count_if(is_open) AS open_issues",
            "avg(hours) AS mean_hours",
        )
    )


def activity_by_department_asof(
    records: DataFrame, feed: DataFrame, mirror: DataFrame
) -> DataFrame:
    """Count records and authors by month and the author's department as of the record date.

    Dates before an author's first entry with a department fall back to the mirror's value. Both
    sides are pre-aggregated to one row per author and day to avoid skew from high-volume bots.
    """
    daily_counts = (
        records.filter("created IS NOT NULL")
        .groupBy("author", expr("CAST(created AS DATE) AS day"))
        .count()
    )
    department_history = (
        filter_dated_entries(feed)
        .filter("department IS NOT NULL")
        .groupBy(*exprs("username AS author", "changed AS day"))
        .agg(expr(f"max_by(department, {ENTRY_RANK}) AS department"))
    )
    # A null day sorts the mirror's department before every history row.
    fallback_departments = mirror.selectExpr(
        "username AS author", "CAST(NULL AS DATE) AS day", "department"
    )
    return (
        as_of_join(
            daily_counts,
            department_history.unionByName(fallback_departments),
            ["author"],
            "day",
            "department",
        )
        .groupBy(expr(f"{month_of('day')} AS month"), "department")
        .agg(*exprs("sum(count) AS records", "count(DISTINCT author) AS authors"))
    )


def approx_active_users(records: DataFrame) -> DataFrame:
    """Estimate daily and rolling 30-day active users.

    A single scan builds one HyperLogLog sketch per day; these are merged for the 30-day estimate.
    """
    daily_sketches = (
        records.filter("author IS NOT NULL AND created IS NOT NULL")
        .groupBy(expr("CAST(created AS DATE) AS day"))
        .agg(*exprs("count(*) AS records", f"{distinct_sketch('author')} AS authors"))
    )
    return (
        daily_sketches.selectExpr("*", "explode(sequence(0, 29)) AS days_later")
        .groupBy(expr("date_add(day, days_later) AS activity_day"))
        .agg(
            *exprs(
                "max(records) FILTER (WHERE days_later = 0) AS records",
                "max(hll_sketch_estimate(authors)) FILTER (WHERE days_later = 0) AS users_1d",
                "hll_sketch_estimate(hll_union_agg(authors)) AS users_30d",
            )
        )
        .filter("records IS NOT NULL")
    )
