"""Market research jobs that read the input tables in `source`.

Set `built` to the target of a completed warehouse build to reuse its fact table instead of
recomputing it from the raw tables. Jobs given a `target` also overwrite a table there.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import (
    baskets,
    buyers,
    pricing,
    reach,
    shares,
    shoppers,
    uncertainty,
    weighting,
)
from tillroll.config import DEFAULT_AS_OF
from tillroll.master_data.resolution import MasterData
from tillroll.models.panel import FACT_AND_PANEL_SIZE, Panel
from tillroll.storage.scratch import as_table
from tillroll.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def canonical_category_performance(
    spark: SparkSession,
    source: str,
    built: str | None = None,
    learned: str | None = None,
) -> DataFrame:
    """Compute brand performance using canonical brand names and confirmed product categories.

    This job needs the raw brand names, so only the panel sizes are read from `built`. `learned`
    is a warehouse target whose stored aliases and product categories are also applied.
    """
    panel = Panel.open(spark, source, built=built, stored=["monthly_panel_size"])
    master_data = MasterData(panel, learned)
    return shares.brand_performance(
        master_data.canonical_purchases, master_data.panel.monthly_panel_size
    )


def manufacturer_share(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Compute each manufacturer's spend, share and reach per month and parent category."""
    panel = Panel.open(spark, source, built=built, stored=FACT_AND_PANEL_SIZE)
    panel.share_fact(
        "year_month", "parent_category", "brand_name", "user_key", "item_price"
    )
    return shares.manufacturer_share(
        panel.purchases, panel.monthly_panel_size, panel.sources["brand_master"]
    )


def private_label_share(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Compute monthly private label share, reach and price ratio by parent category and retailer group."""
    panel = Panel.open(spark, source, built=built)
    return shares.private_label_share(
        panel.purchases, panel.sources["store_lookup"], panel.sources["brand_master"]
    )


def brand_penetration_by_retailer(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Compute each brand's monthly penetration among each retailer group's shoppers."""
    panel = Panel.open(spark, source, built=built)
    panel.share_fact("year_month", "store_name", "brand_name", "user_key", "item_price")
    return shares.penetration_by_retailer(
        panel.purchases, panel.sources["store_lookup"]
    )


def brand_share_trend(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Compute each brand's share and rank, with its prior-month and prior-year shares."""
    return shares.share_trend(Panel.open(spark, source, built=built).purchases)


def regional_retailer_share(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Compute monthly retailer group share per province, based on each receipt's store branch."""
    panel = Panel.open(spark, source, built=built)
    return shares.regional_share(
        panel.purchases,
        panel.sources["raw_receipts"],
        MasterData(panel).branch_locations,
        panel.sources["store_lookup"],
    )


def category_rollup(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Compute pivot-ready subtotals with distinct buyer and trip counts at each hierarchy level."""
    panel = Panel.open(spark, source, built=built, stored=FACT_AND_PANEL_SIZE)
    grain = "year_month", "parent_category", "granular_category", "store_name"
    panel.share_fact(*grain, "user_key", "receipt_id", "item_price")
    return reach.category_rollup(
        panel.purchases,
        panel.monthly_panel_size,
        panel.sources["store_lookup"],
        panel.dim_category,
    )


def rolling_brand_penetration(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_AS_OF,
    built: str | None = None,
) -> DataFrame:
    """Compute rolling 3- and 12-month brand penetration and frequency from distinct buyers."""
    panel = Panel.open(spark, source, as_of, built)
    panel.share_fact("date_key", "brand_name", "user_key", "receipt_id")
    return reach.rolling_penetration(panel.purchases, as_of)


def approx_buyer_reach(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    built: str | None = None,
) -> DataFrame:
    """Write buyer sketches per month and brand, and use them to estimate longer-period reach."""
    sketches = reach.monthly_buyer_sketches(
        Panel.open(spark, source, built=built).purchases
    )
    return reach.reach_from_sketches(
        Warehouse(spark, target).replace("buyer_sketches", sketches)
    )


def exact_buyer_reach(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    built: str | None = None,
) -> DataFrame:
    """Write buyer bitmaps per month and brand, and use them to compute exact longer-period reach.

    The stored bitmaps can be unioned across any months and brands without rescanning line items.
    """
    panel = Panel.open(spark, source, built=built)
    buyer_bitmaps = reach.monthly_buyer_bitmaps(
        panel.purchases, panel.sources["raw_users"]
    )
    return reach.reach_from_bitmaps(
        Warehouse(spark, target).replace("buyer_bitmaps", buyer_bitmaps)
    )


def promo_detection(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_AS_OF,
    built: str | None = None,
) -> DataFrame:
    """Find likely promotions: purchases in the last 90 days at 80% of reference price or less."""
    recent_prices = Panel.open(spark, source, as_of, built).recent_prices.select(
        *pricing.PROMO_INPUT_COLUMNS
    )
    return pricing.promoted_purchases(
        recent_prices if built else as_table(recent_prices)
    )


def approx_reference_prices(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_AS_OF,
    built: str | None = None,
) -> DataFrame:
    """Estimate p10, p50 and p90 prices over the last 90 days per brand, store and category."""
    return pricing.approximate_quantiles(
        Panel.open(spark, source, as_of, built).recent_prices
    )


def exact_price_quantiles(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_AS_OF,
    built: str | None = None,
) -> DataFrame:
    """Compute exact p10, p50 and p90 prices over the last 90 days per brand, store and category."""
    return pricing.exact_quantiles(
        Panel.open(spark, source, as_of, built).recent_prices
    )


def rolling_reference_prices(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_AS_OF,
    built: str | None = None,
) -> DataFrame:
    """Compute 90-day reference prices as of each of the last 15 month ends."""
    purchases = Panel.open(spark, source, as_of, built).purchases
    return pricing.rolling_reference_prices(purchases, as_of)


def mart_promo_intelligence(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    built: str | None = None,
) -> DataFrame:
    """Write each brand's monthly promotional share, discount depth and unit lift."""
    mart = pricing.promo_intelligence(
        Panel.open(spark, source, as_of, built).purchases, as_of
    )
    return Warehouse(spark, target).replace("mart_promo_intelligence", mart)


def brand_price_positioning(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Compute each brand's monthly price per kilo, litre or piece, indexed against its category."""
    return pricing.price_positioning(Panel.open(spark, source, built=built).purchases)


def cross_store_prices(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Compare each product's monthly price across stores, indexed against the cheapest store."""
    return pricing.cross_store_prices(Panel.open(spark, source, built=built).purchases)


def category_price_index(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_AS_OF,
    built: str | None = None,
) -> DataFrame:
    """Compute month-over-month and cumulative like-for-like price change per parent category."""
    return pricing.category_price_index(
        Panel.open(spark, source, as_of, built).purchases, as_of
    )


def retailer_cross_shopping(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Compute monthly shopper overlap and share of wallet between retailer groups."""
    panel = Panel.open(spark, source, built=built)
    return buyers.cross_shopping(panel.purchases, panel.sources["store_lookup"])


def brand_buyer_profile(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_AS_OF,
    built: str | None = None,
) -> DataFrame:
    """Compare quarterly brand and category buyers by gender, age and household size."""
    panel = Panel.open(spark, source, as_of, built)
    user_tables = panel.sources["raw_users"], panel.sources["raw_user_profiles"]
    return buyers.profile(panel.purchases, *user_tables, as_of)


def brand_growth_sources(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_AS_OF,
    built: str | None = None,
) -> DataFrame:
    """Decompose quarterly brand spend change by retained, gained, lost and new-to-panel buyers."""
    return buyers.growth_sources(
        Panel.open(spark, source, as_of, built).purchases, as_of
    )


def panel_retention(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_AS_OF,
    built: str | None = None,
) -> DataFrame:
    """Count the panelists in each monthly cohort who report purchases in each subsequent month."""
    return shoppers.retention(
        Panel.open(spark, source, as_of, built).fact_transactions, as_of
    )


def brand_loyalty(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Compute each brand's repeat rate and its share of its buyers' category spend."""
    return shoppers.loyalty(Panel.open(spark, source, built=built).fact_transactions)


def brand_switching(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_AS_OF,
    built: str | None = None,
) -> DataFrame:
    """Count brand transitions between each buyer's consecutive purchases in a category."""
    return shoppers.switching(
        Panel.open(spark, source, as_of, built).fact_transactions, as_of
    )


def frequent_category_sets(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Find category itemsets that appear on at least 1% of receipts, with their lift."""
    return baskets.frequent_category_sets(
        Panel.open(spark, source, built=built).fact_transactions
    )


def brand_share_intervals(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Compute quarterly brand shares with 95% confidence intervals to quantify sampling error."""
    return uncertainty.share_intervals(
        Panel.open(spark, source, built=built).fact_transactions
    )


def _get_panelists(panel: Panel) -> DataFrame:
    return weighting.get_panelists(
        panel.fact_transactions,
        panel.sources["raw_users"],
        panel.sources["raw_user_profiles"],
    )


def panel_weights(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    built: str | None = None,
) -> DataFrame:
    """Write per-panelist post-stratification weights that match the census by gender and age."""
    panel = Panel.open(spark, source, built=built)
    weights = weighting.post_stratification_weights(
        _get_panelists(panel), panel.sources.lookup("census")
    )
    return Warehouse(spark, target).replace("panel_weights", weights)


def raked_panel_weights(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Rake panel weights to the census marginals for gender, age and household size.

    Logs the number of iterations, as a warning if the weights did not converge.
    """
    panel = Panel.open(spark, source, built=built)
    result = weighting.rake(_get_panelists(panel), panel.sources.lookup("census"))
    if result.settled:
        logger.info("raked weights settled after %d sweeps", result.sweeps)
    else:
        logger.warning("raked weights had not settled after %d sweeps", result.sweeps)
    return result.weights


def weighted_brand_performance(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Compute census-weighted brand reach, spend and share per month and parent category."""
    panel = Panel.open(spark, source, built=built)
    panel.share_fact(
        "year_month", "parent_category", "brand_name", "user_key", "item_price"
    )
    weights = weighting.post_stratification_weights(
        _get_panelists(panel), panel.sources.lookup("census")
    )
    return weighting.weighted_brand_performance(panel.purchases, weights)
