"""Cluster tracker users by usage pattern."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from musterbook.functions.sql import exprs
from musterbook.functions.tracker import COMMENT, EDIT
from musterbook.models import fitting
from musterbook.workspace import materialize, materialize_with_counts

USAGE_COLUMNS = ("reported", "assigned", "comments", "edits")
# K-means occasionally returns fewer than k non-empty clusters, so retry with another seed.
SEEDS = range(1, 21)


def usage_counts(records: DataFrame, issues: DataFrame) -> DataFrame:
    """Count reported issues, assigned issues, comments and edits per login."""
    issue_activity = issues.selectExpr(
        "stack(2, reporter, 'reported', assignee, 'assigned') AS (login, use)"
    )
    record_activity = records.filter(f"{COMMENT} OR {EDIT}").selectExpr(
        "author AS login", f"if({COMMENT}, 'comments', 'edits') AS use"
    )
    return (
        issue_activity.unionByName(record_activity)
        .filter("login IS NOT NULL")
        .groupBy("login")
        .agg(
            *exprs(
                *(f"count_if(use = '{column}') AS {column}" for column in USAGE_COLUMNS)
            )
        )
    )


def usage_segments(
    records: DataFrame, issues: DataFrame, num_segments: int = 5
) -> DataFrame:
    """Return usage counts with a ``segment`` from k-means on log counts; 0 is the least active."""
    usage = materialize(usage_counts(records, issues))
    # Most logins share their counts with others, so fit on the far fewer weighted distinct points.
    points, counts = materialize_with_counts(
        usage.groupBy(*USAGE_COLUMNS).count(), size="true"
    )
    if counts["size"] < 2:
        return usage.selectExpr("*", "0 AS segment")

    model = _fit_kmeans(_with_features(points), min(num_segments, counts["size"]))
    centroids = model.clusterCenters()
    clusters_by_usage = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster].sum()
    )
    segment_ids = ", ".join(
        str(clusters_by_usage.index(cluster)) for cluster in range(len(centroids))
    )
    return model.transform(_with_features(usage)).selectExpr(
        *usage.columns, f"array({segment_ids})[prediction] AS segment"
    )


def _with_features(usage: DataFrame) -> DataFrame:
    log_counts = expr(
        f"array({', '.join(f'log1p({column})' for column in USAGE_COLUMNS)})"
    )
    return usage.withColumn("features", array_to_vector(log_counts))


def _fit_kmeans(points: DataFrame, num_segments: int) -> KMeansModel:
    for seed in SEEDS:
        kmeans = KMeans(
            k=num_segments, seed=seed, weightCol="count", maxIter=fitting.MAX_ITERATIONS
        )
        model = kmeans.setInitSteps(seed + 1).fit(points)
        fitting.require_convergence("usage segmentation", model.summary.numIter)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            return model
    raise fitting.ConvergenceError(
        f"none of {len(SEEDS)} starts kept all {num_segments} segments"
    )
