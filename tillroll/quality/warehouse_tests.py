"""Data quality test definitions for the warehouse tables, and the runner that executes them."""

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.models.marts import is_penetration_out_of_range
from tillroll.models.panel import FACT, Panel
from tillroll.quality import data_tests
from tillroll.quality.data_tests import DataTest
from tillroll.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

RESULTS_TABLE = "data_test_results"
ROW_COUNT = "row_count"

# Key columns: each must be unique and not null.
KEY_COLUMNS = {
    "raw_transactions": ["id"],
    "raw_receipts": ["id"],
    "raw_users": ["id", "firebase_uid"],
    "raw_user_profiles": ["id"],
    "stg_transactions": ["transaction_id"],
    "stg_receipts": ["receipt_id"],
    "stg_users": ["user_id"],
    "stg_feed_brands": ["brand_name"],
    "stg_store_locations": ["osm_id"],
    "dim_time": ["date_key"],
    "dim_store": ["store_name"],
    "dim_brand": ["brand_name"],
    "dim_category": ["granular_category"],
    "dim_user": ["user_key", "user_id"],
    "fact_transactions": ["transaction_id"],
    "mart_panel_summary": ["year_month"],
}

# Additional columns that must not be null.
REQUIRED_COLUMNS = {
    "raw_transactions": ["user_id", "receipt_id"],
    "raw_receipts": ["user_id"],
    "raw_user_profiles": ["user_id"],
    "stg_transactions": ["user_id", "store_name", "granular_category", "item_price"],
    "stg_receipts": ["user_id", "store_name"],
    "dim_store": ["retailer_group"],
    "dim_category": ["parent_category", "group_name"],
    "fact_transactions": ["date_key", "store_name", "granular_category", "user_key"],
    "mart_category_performance": ["year_month", "granular_category", "store_name"],
    "mart_daily_category_store": ["date_key", "parent_category", "store_name"],
}


class DataTestReport(NamedTuple):
    """The stored test `results` and the per-model `row_counts` collected in the same run."""

    results: DataFrame
    row_counts: dict[str, int]


def get_declared_tests(as_of: date) -> list[DataTest]:
    """Return the unique and not-null tests, followed by the relationship and row-level checks."""
    keys = [
        (model, column) for model, columns in KEY_COLUMNS.items() for column in columns
    ]
    required = [
        (model, column)
        for model, columns in REQUIRED_COLUMNS.items()
        for column in columns
    ]
    return [
        *[data_tests.unique(*key) for key in keys],
        *[data_tests.not_null(*model_column) for model_column in keys + required],
        data_tests.relationships(FACT, "date_key", parent=("dim_time", "date_key")),
        data_tests.row_check(
            FACT, "date_key", "no_future_dates", F.col("date_key") > as_of
        ),
        data_tests.relationship_check(
            FACT,
            "granular_category",
            "category_hierarchy",
            ("dim_category", "granular_category"),
        ),
        data_tests.row_check(
            "mart_category_performance",
            "penetration_pct",
            "penetration_bounds",
            is_penetration_out_of_range(),
        ),
    ]


def run_and_store_tests(
    panel: Panel, warehouse: Warehouse, models_to_count: Sequence[str] = ()
) -> DataTestReport:
    """Run every declared test, store the results, and log a pass/fail summary.

    Row counts for `models_to_count` are collected in the same scan to avoid recomputing views.
    """
    tests = get_declared_tests(panel.as_of)
    count_checks = [
        data_tests.row_check(model, "*", ROW_COUNT, F.lit(True))
        for model in models_to_count
    ]
    outcomes = data_tests.run(tests + count_checks, panel.model).toArrow()
    is_count = pc.field("test_name") == ROW_COUNT
    counts = outcomes.filter(is_count)
    test_results = outcomes.filter(~is_count)
    results_df = warehouse.replace(
        RESULTS_TABLE, warehouse.spark.createDataFrame(test_results).coalesce(1)
    )
    if failed_count := test_results["passed"].to_pylist().count(False):
        logger.warning("data tests FAILED: %d of %d", failed_count, len(tests))
    else:
        logger.info("data tests passed: all %d", len(tests))
    return DataTestReport(
        results_df, {row["model_name"]: row["failures"] for row in counts.to_pylist()}
    )


def qualified_test_name() -> Column:
    """Return an expression for the test name, formatted as model.column.test."""
    return F.concat_ws(".", "model_name", "column_name", "test_name")


def failed_tests(warehouse: Warehouse) -> list[str]:
    """Return the tests that failed in the last run on this warehouse, as model.column.test."""
    failed_df = (
        warehouse.read(RESULTS_TABLE)
        .filter(~F.col("passed"))
        .select(qualified_test_name())
    )
    return sorted(name for (name,) in failed_df.collect())
