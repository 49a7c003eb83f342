"""Headcount reports. Deleted and disabled accounts are included unless filtered from the mirror."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc

from musterbook.functions.accounts import DELETED, LIVE, LIVE_AND_ACTIVE
from musterbook.functions.sql import exprs

SITE_CODE_LENGTH = 4


def count_accounts_by(accounts: DataFrame, column: str) -> DataFrame:
    """Count accounts by ``column``, sorted by descending count, then by value with nulls last."""
    return (
        accounts.groupBy(column).count().orderBy(desc("count"), asc_nulls_last(column))
    )


def employees_by_region(mirror: DataFrame) -> DataFrame:
    """Count accounts per region, treating null as its own group."""
    return count_accounts_by(mirror, "region")


def employees_per_office(mirror: DataFrame) -> DataFrame:
    """Count accounts per office, labelled by site code. Offices sharing a site are not merged."""
    office_counts = count_accounts_by(mirror.filter("office IS NOT NULL"), "office")
    return office_counts.selectExpr(
        f"left(office, {SITE_CODE_LENGTH}) AS office_prefix", "count"
    )


def reports_by_vp(mirror: DataFrame) -> DataFrame:
    """Count accounts per vice president. The null group shows 0 but sorts by its actual count."""
    return count_accounts_by(mirror, "vp").selectExpr(
        "vp", "if(vp IS NULL, 0, count) AS count"
    )


def workforce_cube(mirror: DataFrame) -> DataFrame:
    """Return headcounts by region, country and department with all subtotals.

    ``totalled`` is the grouping ID bitmask (region = 4, country = 2, department = 1), which
    distinguishes subtotals from null values.
    """
    dimensions = ("region", "country", "department")
    measures = {
        "accounts": "true",
        "live": LIVE,
        "working": LIVE_AND_ACTIVE,
        "removed": DELETED,
    }
    # Pre-aggregate before the cube to avoid expanding every account row eight times.
    base_counts = mirror.groupBy(*dimensions).agg(
        *exprs(
            *(
                f"count_if({condition}) AS {name}"
                for name, condition in measures.items()
            )
        )
    )
    return (
        base_counts.cube(*dimensions)
        .agg(
            *exprs(
                "int(grouping_id()) AS totalled",
                *(f"sum({m}) AS {m}" for m in measures),
            )
        )
        .select("totalled", *dimensions, *measures)
    )
