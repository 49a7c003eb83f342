"""Attachment storage usage and forecasts. Secured issues are included."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from musterbook.functions.accounts import DELETED
from musterbook.functions.dates import month_of
from musterbook.functions.sql import date_literal, exprs
from musterbook.functions.tracker import ATTACHMENT
from musterbook.operators.joins import lookup_join
from musterbook.operators.series import series_window, fill_calendar


def _attachments_with_project(records: DataFrame, issues: DataFrame) -> DataFrame:
    issue_projects = issues.selectExpr("id AS issue_id", "project")
    return lookup_join(records.filter(ATTACHMENT), issue_projects, "issue_id")


def attachment_storage(
    records: DataFrame, issues: DataFrame, mirror: DataFrame
) -> DataFrame:
    """Return attachment storage per project and the amount uploaded by former employees."""
    usage_by_author = (
        _attachments_with_project(records, issues)
        .groupBy("project", "author")
        .agg(
            *exprs(
                "count(*) AS files",
                "sum(filesize) AS bytes",
                "max(filesize) AS largest",
            )
        )
    )
    leavers = mirror.filter(DELETED).selectExpr(
        "username AS author", "true AS has_left"
    )
    return (
        lookup_join(usage_by_author, leavers, "author")
        .groupBy("project")
        .agg(
            *exprs(
                "sum(files) AS attachments",
                "coalesce(sum(bytes), 0) AS total_bytes",
                "max(largest) AS largest_bytes",
                "coalesce(sum(bytes) FILTER (WHERE has_left), 0) AS leaver_bytes",
            )
        )
    )


def storage_forecast(
    records: DataFrame, issues: DataFrame, as_of: date, months_ahead: int = 12
) -> DataFrame:
    """Forecast each project's storage from its current usage and least-squares monthly growth.

    The regression is fitted to month-end totals, starting at 0 the month before the first upload.
    """
    monthly_uploads = (
        _attachments_with_project(records, issues)
        .filter("filesize > 0 AND project IS NOT NULL")
        .groupBy("project", expr(f"{month_of('created')} AS month"))
        .agg(expr("sum(filesize) AS added"))
    )
    window = series_window(["project"], "month")
    uploads_with_baseline = (
        monthly_uploads.filter(f"month <= {date_literal(as_of)}")
        .selectExpr(
            "*", f"if(row_number() {window} = 1, add_months(month, -1), NULL) AS origin"
        )
        .selectExpr("project", "stack(2, origin, 0L, month, added) AS (month, added)")
    )
    return (
        fill_calendar(
            uploads_with_baseline,
            ["project"],
            "month",
            "month",
            month_of(date_literal(as_of)),
        )
        .selectExpr(
            "project", f"sum(added) {window} AS total", f"row_number() {window} AS step"
        )
        .groupBy("project")
        .agg(
            *exprs(
                "max(step) AS months",
                "max(total) AS current_bytes",
                "regr_slope(total, step) AS bytes_per_month",
            )
        )
        .selectExpr(
            "*", f"current_bytes + {months_ahead} * bytes_per_month AS forecast_bytes"
        )
    )
