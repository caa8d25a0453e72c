"""Tests for the holdout performance and reproducibility of the ML models."""

from datetime import date, datetime
from statistics import mean

import duckdb
import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from tests.compare import collect_by_key, collect_rows
from tests.inputs import make_category, make_line
from tillroll.learning import jobs, lapse, segments
from tillroll.models.panel import Panel

LAST_YEAR = datetime(2025, 6, 1)


def test_category_predictions_meet_holdout_accuracy_threshold(spark, sample):
    predictions = jobs.predict_line_category(spark, sample).collect()
    holdout_rows = [row for row in predictions if row.line_role == "test"]
    assert (
        mean(row.predicted_category == row.given_category for row in holdout_rows)
        >= 0.92
    )
    assert all(
        row.predicted_category and 0 <= row.confidence <= 1 for row in predictions
    )


def test_predictions_handle_unseen_text_without_label_leakage(spark, inputs):
    def make_bread_line(**overrides):
        return make_line(
            normalized_name="rye bread", normalized_brand=None, **overrides
        )

    training_lines = [make_line(created_at=LAST_YEAR), make_line(created_at=None)]
    training_lines += [make_bread_line(granular_category="Bread", created_at=LAST_YEAR)]
    scoring_lines = [
        make_bread_line(id="mislabelled", granular_category="Toys"),
        make_line(
            id="blank",
            granular_category=None,
            normalized_name=None,
            normalized_brand=None,
        ),
    ]
    excluded_lines = [
        make_line(granular_category=None, is_deposit=True),
        make_line(granular_category="Unlisted"),
    ]
    hierarchy = [make_category(name) for name in ("Milk", "Bread", "Toys")]
    source = inputs(
        raw_transactions=training_lines + scoring_lines + excluded_lines,
        category_hierarchy=hierarchy,
    )
    assert collect_rows(
        jobs.predict_line_category(spark, source).drop("confidence")
    ) == [
        ("blank", "missing", None, "Milk"),
        ("mislabelled", "test", "Toys", "Bread"),
    ]
    untrained_predictions_df = jobs.predict_line_category(
        spark, inputs(raw_transactions=scoring_lines, category_hierarchy=hierarchy)
    )
    assert (
        collect_rows(untrained_predictions_df, "predicted_category", "confidence")
        == [(None, 0.0)] * 2
    )


def test_segments_are_compact_and_deterministic(spark, sample):
    assignments = jobs.shopper_segments(spark, sample).orderBy("user_key").toPandas()
    rerun_assignments = collect_by_key(
        jobs.shopper_segments(spark, sample), "user_key", "segment_id"
    )
    assert rerun_assignments == dict(
        zip(assignments.user_key, assignments.segment_id, strict=True)
    )

    panel = Panel.open(spark, sample)
    parent_categories = segments.list_parent_categories(panel.dim_category)
    profiles_df = segments.build_spend_profiles(
        panel.fact_transactions, panel.dim_category, parent_categories
    )
    profiles = np.array(
        [row.profile for row in profiles_df.orderBy("user_key").collect()]
    )
    centroids = np.array(
        [
            profiles[assignments.segment_id == segment].mean(axis=0)
            for segment in range(6)
        ]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(assignments)), assignments.segment_id]
    assert assignments.distance.to_numpy() == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances == distances.min(axis=1)) >= 0.95
    assert (assigned_distances**2).sum() <= 0.7 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize(("distinct_profiles", "used"), [(2, 2), (7, 6)])
def test_segment_count_matches_distinct_profiles_up_to_limit(
    spark, inputs, distinct_profiles, used
):
    lines = [
        make_line(user_id=f"{prefix}{n}", granular_category=name, item_price=price)
        for n in range(distinct_profiles)
        for prefix in "ab"
        for name, price in [("Milk", 1.0), ("Bread", 20.0**n)]
    ]
    hierarchy = [make_category("Milk"), make_category("Bread", "Bakery")]
    assignments_df = jobs.shopper_segments(
        spark, inputs(raw_transactions=lines, category_hierarchy=hierarchy)
    )
    assert collect_rows(assignments_df.select("segment_id").distinct()) == [
        (segment,) for segment in range(used)
    ]


def test_lapse_model_meets_auc_threshold_without_future_data_leakage(
    spark, sample, inputs, target
):
    predictions = jobs.predict_panelist_lapse(spark, sample, target).toPandas()
    lapsed_scores = predictions[predictions.lapsed].lapse_probability.to_numpy()
    retained_scores = predictions[~predictions.lapsed].lapse_probability.to_numpy()
    assert (1 + np.sign(lapsed_scores[:, None] - retained_scores).mean()) / 2 >= 0.8
    probabilities = dict(
        zip(predictions.user_key, predictions.lapse_probability, strict=True)
    )

    cutoff = date(2026, 1, 30)
    history_source = inputs()
    cutoff_filters = {
        "raw_transactions": f"date < '{cutoff}' AND created_at < '{cutoff}'"
    }
    for table in ("raw_transactions", "raw_receipts", "raw_users"):
        snapshot = duckdb.read_parquet(f"{sample}/{table}.parquet").filter(
            cutoff_filters.get(table, "true")
        )
        snapshot.write_parquet(f"{history_source}/{table}.parquet")
    history_predictions_df = jobs.predict_panelist_lapse(spark, history_source)
    assert (
        collect_by_key(history_predictions_df, "user_key", "lapse_probability")
        == probabilities
    )

    saved_model = LogisticRegressionModel.load(f"{target}/lapse_model")
    rescored_df = lapse.predict(
        Panel.open(spark, sample).fact_transactions, saved_model, cutoff
    )
    assert collect_by_key(rescored_df, "user_key", "lapse_probability") == probabilities
