"""Jobs that train a model on the tables in `source`, save it under `target` and apply it."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import ACTIVE_DAYS, DEFAULT_AS_OF
from tillroll.learning import lapse, line_categories, segments
from tillroll.models.panel import Panel
from tillroll.storage import files
from tillroll.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def predict_line_category(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Train on earlier quarters, then predict categories for unlabelled and current-quarter lines.

    Saves the model and the predictions, and logs the accuracy on this quarter's labelled lines.
    """
    panel = Panel.open(spark, source)
    warehouse = Warehouse(spark, target)
    quarter_start = date(as_of.year, as_of.month - (as_of.month - 1) % 3, 1)
    lines = line_categories.split_lines(
        panel.sources["raw_transactions"],
        panel.sources["raw_receipts"],
        panel.dim_category,
        test_from=quarter_start,
    )
    is_training = F.col("line_role") == "training"
    model = warehouse.replace(
        "line_category_model", line_categories.train(lines.filter(is_training))
    )
    predictions = line_categories.predict(lines.filter(~is_training), model).select(
        "transaction_id",
        "line_role",
        "given_category",
        "predicted_category",
        "confidence",
    )
    saved_predictions = warehouse.replace("predicted_line_categories", predictions)
    is_correct = F.col("predicted_category") == F.col("given_category")
    correct, total = saved_predictions.agg(
        F.count_if(is_correct), F.count("given_category")
    ).first()
    logger.info(
        "category accuracy %.1f%% on %d test lines",
        100 * correct / max(total, 1),
        total,
    )
    return saved_predictions


def shopper_segments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    built: str | None = None,
) -> DataFrame:
    """Cluster panelists into six segments by category spend; save segment sizes and centroids."""
    panel = Panel.open(spark, source, built=built)
    categories = segments.list_parent_categories(panel.dim_category)
    profiles = segments.build_spend_profiles(
        panel.fact_transactions, panel.dim_category, categories
    )
    assignments = segments.assign_segments(profiles, len(categories))
    centroids = segments.compute_centroids(assignments, len(categories))
    centroids = centroids.withColumn(
        "parent_categories", F.lit(categories).cast("array<string>")
    )
    saved_centroids = Warehouse(spark, target).replace(
        "shopper_segment_centres", centroids
    )
    return segments.with_distance(assignments, saved_centroids).select(
        "user_key", "total_spend", "segment_id", "distance"
    )


def predict_panelist_lapse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    built: str | None = None,
    lookbacks: int = lapse.LOOKBACKS,
) -> DataFrame:
    """Return each panelist's lapse probability 60 days before `as_of`, with the actual outcome.

    The model is trained on `lookbacks` earlier snapshots of each panelist. Once saved, it can be
    loaded and passed to `lapse.predict` to score any later date.
    """
    panel = Panel.open(spark, source, as_of, built)
    fact = panel.share_fact(
        "user_key", "receipt_id", "date_key", "created_at"
    ).fact_transactions
    cutoff = as_of - timedelta(days=ACTIVE_DAYS)
    model = lapse.train(fact, cutoff, lookbacks)
    with files.replacing(
        spark, Warehouse(spark, target).path("lapse_model")
    ) as model_dir:
        model.save(model_dir)
    return lapse.outcomes(fact, cutoff, as_of).join(
        lapse.predict(fact, model, cutoff), "user_key"
    )
