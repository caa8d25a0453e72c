"""Trace data test failures to the affected line items and client extracts.

Failure counts alone do not show whether a release is safe to publish. Line items dated outside the
calendar affect only clients subscribed to all months, while a missing price lowers a brand's spend.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.delivery.extracts import SUBSCRIPTION_FILTER_COLUMNS, apply_subscriptions
from tillroll.functions.numbers import or_zero
from tillroll.models.marts import PERFORMANCE_KEY
from tillroll.models.measures import is_branded, sum_spend
from tillroll.models.panel import FACT, Panel
from tillroll.operators import sieve
from tillroll.quality.data_tests import get_failures_by_row
from tillroll.quality.warehouse_tests import get_declared_tests
from tillroll.storage.scratch import as_table

LINE_MODELS = ("stg_transactions", FACT)


def get_failing_lines(panel: Panel) -> DataFrame:
    """Return one row per declared `test` and failing line item in the staging or fact table."""
    tests = get_declared_tests(panel.as_of)
    failures = [
        get_failures_by_row(model, tests, panel.model).select(
            "test", "transaction_id", "receipt_id"
        )
        for model in LINE_MODELS
    ]
    return reduce(DataFrame.union, failures)


def compute_client_exposure(
    failing_lines: DataFrame, purchases: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Return affected extract `cells`, failing `lines` and those lines' spend per client and test.

    Unbranded lines belong to no cell and are excluded, although they affect shares and panel sizes.
    """
    _, candidates = sieve.split(
        purchases.filter(is_branded()), failing_lines, ["transaction_id"]
    )
    affected_purchases = candidates.join(
        failing_lines.drop("receipt_id"), "transaction_id"
    )
    cells = affected_purchases.groupBy("test", *PERFORMANCE_KEY).agg(
        F.count("*").alias("lines"), or_zero(sum_spend()).alias("spend")
    )
    line_count = F.sum("lines").alias("lines")
    totals = cells.groupBy("test", *SUBSCRIPTION_FILTER_COLUMNS).agg(
        F.count("*").alias("cells"), line_count, F.sum("spend").alias("spend")
    )
    return (
        apply_subscriptions(as_table(totals), subscriptions)
        .groupBy("client_name", "test")
        .agg(
            F.sum("cells").alias("cells"),
            line_count,
            F.sum("spend").cast("double").alias("spend"),
        )
    )
