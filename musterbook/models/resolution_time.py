"""Predict the resolution time of new issues."""

from datetime import date

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from musterbook.functions.sql import date_literal
from musterbook.functions.tracker import RESOLUTION_HOURS, VISIBLE
from musterbook.models import fitting
from musterbook.workspace import materialize

# Feature hashing needs no vocabulary, so nulls and unseen terms need no special handling.
NUM_HASH_FEATURES = 1 << 16
# L2 regularization strength: shrinks each coefficient as if this many issues showed no effect.
PRIOR_STRENGTH = 8.0

_TERMS_EXPR = r"""concat(
    array(concat_ws('=', 'project', project),
          concat_ws('=', 'issuetype', issuetype),
          concat_ws('=', 'priority', priority)),
    regexp_extract_all(lower(coalesce(summary, '')), r'[\p{L}\p{N}]+', 0)) AS terms"""


def resolution_time_model(issues: DataFrame, cutoff: date) -> DataFrame:
    """Return ``(issue_id, predicted_hours, actual_hours)`` for issues created from ``cutoff`` on.

    Fits a ridge regression on ln(1 + hours) using the project, type, priority and summary words
    of issues resolved before the cutoff. Predictions are null if there is no training data.
    """
    cutoff_ts = f"CAST({date_literal(cutoff)} AS TIMESTAMP_NTZ)"
    features = issues.filter(VISIBLE).selectExpr(
        "*", _TERMS_EXPR, f"{RESOLUTION_HOURS} AS hours"
    )
    resolved = features.filter(f"hours IS NOT NULL AND resolutiondate < {cutoff_ts}")
    train_df = materialize(resolved.selectExpr("terms", "log1p(hours) AS label"))
    train_size, min_label, max_label = train_df.selectExpr(
        "count(*)", "min(label)", "max(label)"
    ).first()

    test_df = features.filter(f"created >= {cutoff_ts}")
    if min_label == max_label:
        prediction_sql = f"{min_label!r}D" if train_size else "double(NULL)"
    else:
        hasher = HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        )
        model = LinearRegression(
            regParam=PRIOR_STRENGTH / train_size,
            standardization=False,
            solver="l-bfgs",
            tol=1e-4,
            maxIter=fitting.MAX_ITERATIONS,
        ).fit(hasher.transform(train_df))
        fitting.require_convergence(
            "resolution time model", model.summary.totalIterations
        )
        test_df = model.transform(hasher.transform(test_df))
        # Clip predictions to the training label range, since many terms can sum to extreme values.
        prediction_sql = f"least(greatest(prediction, {min_label!r}D), {max_label!r}D)"
    return test_df.selectExpr(
        "id AS issue_id",
        f"round(expm1({prediction_sql}), 3) AS predicted_hours",
        "hours AS actual_hours",
    )
