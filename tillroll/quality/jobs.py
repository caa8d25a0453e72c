"""Data quality jobs for the input tables in `source`. They report problems without fixing them.

Set `built` to the target of a completed warehouse build to check its materialized tables.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_AS_OF
from tillroll.models.marts import PERFORMANCE_INPUTS, PERFORMANCE_KEY
from tillroll.models.panel import STORED_MODELS, Panel
from tillroll.quality import audits, exposure, master_integrity, warehouse_tests
from tillroll.sources.tables import Sources
from tillroll.storage.scratch import as_table
from tillroll.storage.warehouse import Warehouse


def run_data_tests(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    built: str | None = None,
) -> DataFrame:
    """Run all declared tests on the raw tables and models, and write one result per test."""
    panel = Panel.open(spark, source, as_of, built, stored=STORED_MODELS)
    panel.share_fact("transaction_id", "date_key", *PERFORMANCE_INPUTS)
    return warehouse_tests.run_and_store_tests(panel, Warehouse(spark, target)).results


def _open_panel_for_tests(
    spark: SparkSession, source: str, as_of: date, built: str | None
) -> Panel:
    line_cols = ["transaction_id", "receipt_id", "user_key", "date_key", "item_price"]
    return Panel.open(spark, source, as_of, built).share_fact(
        *line_cols, *PERFORMANCE_KEY
    )


def store_failing_lines(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    built: str | None = None,
) -> DataFrame:
    """Record each staging and fact row that fails a data test, with its receipt ID, for repair."""
    failing_lines = exposure.get_failing_lines(
        _open_panel_for_tests(spark, source, as_of, built)
    )
    return Warehouse(spark, target).replace(
        "failing_lines", failing_lines, partition_by="test"
    )


def client_failure_exposure(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_AS_OF,
    built: str | None = None,
) -> DataFrame:
    """Report the cells, line items and spend in each client's extract affected by each failed test.

    Review this before waiving a test, and use it to decide which clients to notify.
    """
    panel = _open_panel_for_tests(spark, source, as_of, built)
    failing_lines = as_table(exposure.get_failing_lines(panel))
    return exposure.compute_client_exposure(
        failing_lines, panel.purchases, panel.sources.lookup("subscriptions")
    )


def orphan_categories(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Report purchase categories missing from the hierarchy, with the affected line counts."""
    panel = Panel.open(spark, source, built=built)
    return audits.find_orphan_categories(panel.fact_transactions, panel.dim_category)


def parent_category_mismatches(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Report line counts and spend where the parent category does not match the hierarchy."""
    panel = Panel.open(spark, source, built=built)
    return audits.find_parent_mismatches(panel.fact_transactions, panel.dim_category)


def invalid_purchase_dates(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_AS_OF,
    built: str | None = None,
) -> DataFrame:
    """Report purchases whose date is missing, in the future or outside the calendar."""
    return audits.find_invalid_dates(
        Panel.open(spark, source, as_of, built).fact_transactions, as_of
    )


def master_data_integrity(spark: SparkSession, source: str) -> DataFrame:
    """Report ownership, foreign key and uniqueness violations in brand, alias and category data."""
    sources = Sources(spark, source)
    return master_integrity.find_integrity_violations(
        sources["brand_master"],
        sources["brand_aliases"],
        sources.lookup("brand_categories"),
        sources.lookup("product_categories"),
        sources["category_hierarchy"],
    )


def line_exclusion_audit(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Summarize all raw line items by month and outcome, and quarantine the excluded ones."""
    sources = Sources(spark, source)
    outcomes = audits.classify_line_outcomes(
        sources["raw_transactions"], sources["raw_receipts"], sources["raw_users"]
    )
    excluded = outcomes.filter(F.col("outcome") != audits.KEPT).withColumnRenamed(
        "outcome", "reason"
    )
    Warehouse(spark, target).replace("quarantined_lines", excluded)
    return audits.summarize_outcomes(outcomes)


def receipt_total_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each completed receipt's printed total with its line items to detect misreads."""
    panel = Panel.open(spark, source)
    return audits.reconcile_totals(
        panel.stg_receipts, panel.sources["raw_transactions"]
    )


def duplicate_receipts(spark: SparkSession, source: str) -> DataFrame:
    """Report receipts that duplicate an earlier upload by the same or another user."""
    return audits.find_duplicate_receipts(Panel.open(spark, source).stg_receipts)


def late_receipt_restatement(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_AS_OF,
    built: str | None = None,
) -> DataFrame:
    """Report how late uploads changed each month's buyers and spend after initial publication."""
    return audits.compute_restatements(
        Panel.open(spark, source, as_of, built).purchases, as_of
    )
