"""Predict which panelists will lapse (churn) by reporting no purchases in the next 60 days.

To avoid data leakage, the model is trained only on historical snapshots of each panelist. Every
snapshot is old enough for its label to be known by the prediction date.
"""

from datetime import date, timedelta

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import ACTIVE_DAYS
from tillroll.functions.numbers import null_to_false
from tillroll.learning.layout import repartition_deterministically

LOOKBACKS = 6
DAYS_BETWEEN_LOOKBACKS = 30

# Two synthetic examples act as a prior: a long-inactive panelist who lapses and a weekly shopper
# who does not. They only matter while the panel has too little history to contain both classes.
PRIOR = {
    "silent_days": [180, 1],
    "tenure_days": [200, 200],
    "days_in_month": [0, 5],
    "days_in_quarter": [0, 13],
    "shopping_days": [2, 28],
    "label": [1.0, 0.0],
}


def _is_known_before(cutoff: date | Column) -> Column:
    """Check whether a purchase was both made and reported before `cutoff`."""
    return null_to_false(
        (F.col("date_key") < cutoff) & (F.col("created_at").cast("date") < cutoff)
    )


def _activity_snapshots(
    fact: DataFrame, cutoff: date, snapshot_dates: list[date]
) -> DataFrame:
    """Compute each panelist's activity as of each snapshot date, using only data before `cutoff`.

    `label` is 1 if there is no known purchase in the 60 days from the snapshot date.
    """
    shopping_days = (
        fact.filter(_is_known_before(cutoff))
        .groupBy("user_key", "date_key")
        .agg(F.min("created_at").alias("created_at"))
        .withColumn("view_day", F.explode(F.lit(snapshot_dates)))
    )
    days_ago = F.datediff("view_day", "date_key")
    purchase_age = F.when(_is_known_before(F.col("view_day")), days_ago)
    return (
        shopping_days.groupBy("user_key", "view_day")
        .agg(
            F.min(purchase_age).alias("silent_days"),
            F.max(purchase_age).alias("tenure_days"),
            F.count_if(purchase_age <= 30).alias("days_in_month"),
            F.count_if(purchase_age <= 90).alias("days_in_quarter"),
            F.count(purchase_age).alias("shopping_days"),
            (F.count_if(days_ago.between(-ACTIVE_DAYS, 0)) == 0)
            .cast("double")
            .alias("label"),
        )
        .filter(F.col("shopping_days") > 0)
    )


def _feature_columns() -> list[Column]:
    recency = F.col("silent_days")
    shopping_days = F.col("shopping_days")
    # Smooth by 30 days so that panelists with only one shopping day also have an average gap.
    avg_gap = (F.col("tenure_days") - recency + 30) / shopping_days
    features = [
        recency,
        recency / avg_gap,
        "tenure_days",
        "days_in_month",
        "days_in_quarter",
    ]
    return [F.log1p(feature) for feature in (*features, shopping_days)]


def train(
    fact: DataFrame, cutoff: date, lookbacks: int = LOOKBACKS
) -> LogisticRegressionModel:
    """Fit a logistic regression model on the data available before `cutoff`.

    Each panelist contributes one example on each of `lookbacks` monthly snapshot dates, which
    bounds the training set size. Features use the panelist's full history up to the snapshot date.
    """
    snapshot_dates = [
        cutoff - timedelta(days=ACTIVE_DAYS + 1 + lookback * DAYS_BETWEEN_LOOKBACKS)
        for lookback in range(lookbacks)
    ]
    prior = fact.sparkSession.createDataFrame(pa.table(PRIOR))
    examples = _activity_snapshots(fact, cutoff, snapshot_dates).unionByName(
        prior, allowMissingColumns=True
    )
    examples = repartition_deterministically(
        examples, "user_key", "view_day", "label"
    ).select(array_to_vector(F.array(*_feature_columns())).alias("features"), "label")
    return LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(examples)


def predict(fact: DataFrame, model: LogisticRegressionModel, cutoff: date) -> DataFrame:
    """Return the `lapse_probability` of each panelist with a purchase known before `cutoff`."""
    terms = zip(model.coefficients, _feature_columns(), strict=True)
    log_odds = model.intercept + sum(
        feature * float(weight) for weight, feature in terms
    )
    probability = F.round(1 / (1 + F.exp(-log_odds)), 6).alias("lapse_probability")
    return _activity_snapshots(fact, cutoff, [cutoff]).select("user_key", probability)


def outcomes(fact: DataFrame, cutoff: date, as_of: date) -> DataFrame:
    """Return each panelist's history before `cutoff` and whether they `lapsed` through `as_of`."""
    is_known = _is_known_before(cutoff)
    return fact.groupBy("user_key").agg(
        F.count_distinct(F.when(is_known, F.col("receipt_id"))).alias(
            "history_receipts"
        ),
        F.max(F.when(is_known, F.col("date_key"))).alias("last_purchase_date"),
        (F.count_if(F.col("date_key").between(cutoff, as_of)) == 0).alias("lapsed"),
    )
