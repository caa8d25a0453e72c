"""One job per warehouse model, built from the input tables in `source`.

Staging models and the enriched transactions are views: they are returned but not materialized.
Every other job overwrites its table under `target` and returns the stored result.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.config import DEFAULT_AS_OF
from tillroll.models.marts import (
    DAILY_INPUTS,
    PERFORMANCE_INPUTS,
    is_penetration_out_of_range,
)
from tillroll.models.panel import FACT_AND_PANEL_SIZE, Panel
from tillroll.storage.warehouse import Warehouse


def stg_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Stage product lines of completed receipts: trim, fill defaults and update category names."""
    return Panel.open(spark, source).stg_transactions


def stg_receipts(spark: SparkSession, source: str) -> DataFrame:
    """Stage the cleaned headers of completed receipts."""
    return Panel.open(spark, source).stg_receipts


def stg_users(spark: SparkSession, source: str) -> DataFrame:
    """Stage each account with the gender from its latest profile."""
    return Panel.open(spark, source).stg_users


def stg_feed_brands(spark: SparkSession, source: str) -> DataFrame:
    """Stage each catalogue brand with its most common nutrition grades and category."""
    return Panel.open(spark, source).stg_feed_brands


def stg_store_locations(spark: SparkSession, source: str) -> DataFrame:
    """Stage the store locations that have coordinates, with text fields trimmed."""
    return Panel.open(spark, source).stg_store_locations


def dim_time(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Build the daily time dimension with period boundaries, weekends and public holidays."""
    return Panel.open(spark, source).store("dim_time", Warehouse(spark, target))


def dim_store(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Build the store dimension: each chain's retailer group, type and location summary."""
    return Panel.open(spark, source).store("dim_store", Warehouse(spark, target))


def dim_brand(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Build the dimension of canonical and new brands, with ownership and catalogue attributes."""
    return Panel.open(spark, source).store("dim_brand", Warehouse(spark, target))


def dim_category(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the category dimension, excluding rebate and deposit categories."""
    return Panel.open(spark, source).store("dim_category", Warehouse(spark, target))


def dim_user(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build the panelist dimension: surrogate key, gender and activity; no name, email or login."""
    return Panel.open(spark, source, as_of).store("dim_user", Warehouse(spark, target))


def fact_transactions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the purchase fact table: one row per product line of a known panelist."""
    return Panel.open(spark, source).store(
        "fact_transactions", Warehouse(spark, target)
    )


def transactions_enriched(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Return the fact rows enriched with calendar, store, brand and category attributes."""
    return Panel.open(spark, source, built=built).transactions_enriched


def monthly_panel_size(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    built: str | None = None,
) -> DataFrame:
    """Count the panelists with at least one purchase in each month."""
    panel = Panel.open(spark, source, built=built)
    return panel.store("monthly_panel_size", Warehouse(spark, target))


def purchase_frequency(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    built: str | None = None,
) -> DataFrame:
    """Compute trips per buyer by month, category, store and brand."""
    panel = Panel.open(spark, source, built=built)
    return panel.store("purchase_frequency", Warehouse(spark, target))


def reference_prices(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    built: str | None = None,
) -> DataFrame:
    """Compute each brand's baseline price per store and category over the last 90 days."""
    panel = Panel.open(spark, source, as_of, built)
    return panel.store("reference_prices", Warehouse(spark, target))


def mart_category_performance(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    built: str | None = None,
) -> DataFrame:
    """Build the core mart: penetration, frequency, spend, price and share for each brand.

    One row per month, category, store and brand. Raises ValueError if any penetration is outside
    the range 0 to 100.
    """
    panel = Panel.open(spark, source, built=built, stored=FACT_AND_PANEL_SIZE)
    panel.share_fact(*PERFORMANCE_INPUTS)
    mart = panel.store("mart_category_performance", Warehouse(spark, target))
    if not mart.filter(is_penetration_out_of_range()).isEmpty():
        raise ValueError("mart_category_performance has a penetration outside 0 to 100")
    return mart


def mart_daily_category_store(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    built: str | None = None,
) -> DataFrame:
    """Build the daily mart of buyers, spend and units per parent category and store."""
    panel = Panel.open(spark, source, built=built).share_fact(*DAILY_INPUTS)
    return panel.store("mart_daily_category_store", Warehouse(spark, target))


def mart_panel_summary(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    built: str | None = None,
) -> DataFrame:
    """Build the monthly panel health mart: size, volumes, coverage and fill rates."""
    panel = Panel.open(spark, source, built=built)
    return panel.store("mart_panel_summary", Warehouse(spark, target))
