"""Predict each account's probability of leaving within a year."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import ElementwiseProduct, FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, unwrap_udt

from musterbook.functions.accounts import DELETED, DEPARTURE_DATE, LIVE
from musterbook.functions.sql import date_literal
from musterbook.models import fitting
from musterbook.workspace import materialize_with_counts

FEATURES = ("title", "department", "region", "company", "tenure")

# Feature hashing needs no vocabulary, so null and unseen values need no special handling.
NUM_HASH_FEATURES = 1 << 14
# L2 regularization strength: the weight of the prior that shrinks coefficients towards zero.
PRIOR_STRENGTH = 10.0


def leaver_risk_model(mirror: DataFrame, as_of: date) -> DataFrame:
    """Return ``(username, risk, has_left)`` for staff employed one year before ``as_of``.

    A logistic regression is trained on the preceding year, so ``has_left`` is a held-out label.
    """
    train_df, counts = materialize_with_counts(
        build_staff_features(mirror, as_of, years_ago=2)
        .groupBy(*FEATURES, "has_left")
        .count(),
        leavers="has_left",
        stayers="NOT has_left",
    )
    test_df = build_staff_features(mirror, as_of, years_ago=1)
    if not (counts["leavers"] and counts["stayers"]):
        constant_risk = 1.0 if counts["leavers"] else 0.0
        return test_df.select("username", lit(constant_risk).alias("risk"), "has_left")

    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    num_accounts = train_df.selectExpr("sum(count)").first()[0]
    model = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_STRENGTH / num_accounts,
        standardization=False,
        maxIter=fitting.MAX_ITERATIONS,
    ).fit(
        hasher.transform(train_df).selectExpr(
            "features", "double(has_left) AS label", "count"
        )
    )
    fitting.require_convergence("leaver risk model", model.summary.totalIterations)
    return _with_risk(hasher.transform(test_df), model).select(
        "username", "risk", "has_left"
    )


def build_staff_features(mirror: DataFrame, as_of: date, years_ago: int) -> DataFrame:
    """Return features and one-year attrition labels for staff ``years_ago`` years before ``as_of``."""
    start = f"add_months({date_literal(as_of)}, {-12 * years_ago})"
    end = f"add_months({date_literal(as_of)}, {-12 * (years_ago - 1)})"
    # Tenure bins double in width: 0-3 months, 3-9, 9-21 and so on.
    tenure_sql = f"string(floor(log2(1 + datediff({start}, created) / 91))) AS tenure"
    return mirror.filter(
        f"created <= {start} AND ({LIVE} OR ({DELETED} AND {DEPARTURE_DATE} > {start}))"
    ).selectExpr(
        "username",
        *(tenure_sql if name == "tenure" else name for name in FEATURES),
        f"{DELETED} AND {DEPARTURE_DATE} <= {end} AS has_left",
    )


def _with_risk(accounts: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add a ``risk`` column computed directly from the model coefficients.

    The fitted model references its session, which Spark 4.1 fails to serialize for executors once
    anything in that session has used an ``Observation``.
    """
    scaler = ElementwiseProduct(
        scalingVec=model.coefficients, inputCol="features", outputCol="effects"
    )
    log_odds = f"aggregate(effects.values, {model.intercept!r}D, (total, effect) -> total + effect)"
    return (
        scaler.transform(accounts)
        .withColumn("effects", unwrap_udt("effects"))
        .selectExpr("*", f"round(1 / (1 + exp(-{log_odds})), 6) AS risk")
    )
