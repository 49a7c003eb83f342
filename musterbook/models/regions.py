"""Impute missing regions from colleagues at the same location."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from musterbook.functions.accounts import LIVE
from musterbook.functions.sql import exprs
from musterbook.operators.joins import lookup_join

# Ordered from most to least predictive of region.
LOCATION_COLUMNS = ("office", "locale", "country")


def missing_region_fill(mirror: DataFrame) -> DataFrame:
    """Impute each live account's missing region as the mode at its most predictive known location.

    ``support`` counts the colleagues there who have that region, and ``confidence`` is their share.
    """
    stack_args = ", ".join(
        f"{rank}, '{column}', {column}" for rank, column in enumerate(LOCATION_COLUMNS)
    )
    locations = mirror.filter(LIVE).selectExpr(
        "username",
        "region",
        f"stack({len(LOCATION_COLUMNS)}, {stack_args}) AS (rank, basis, place)",
    )
    region_modes = (
        locations.filter("region != '' AND place != ''")
        .groupBy("basis", "place", "region")
        .count()
        .groupBy("basis", "place")
        .agg(expr("""struct(basis,
                          min_by(region, struct(-count, region)) AS predicted_region,
                          max(count) AS support,
                          max(count) / sum(count) AS confidence) AS vote"""))
    )
    return (
        lookup_join(
            locations.filter("coalesce(region, '') = ''"),
            region_modes,
            "basis",
            "place",
        )
        .groupBy("username")
        .agg(*exprs("min_by(vote, if(vote IS NULL, NULL, rank)) AS vote"))
        .selectExpr("username", "vote.*")
    )
