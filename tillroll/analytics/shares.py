"""Market share by spend for brands, manufacturers, private labels and retailers.

Totals over curated, low-cardinality dimensions (manufacturers, retailer groups) use a window over
aggregated rows. Totals over raw brand names, whose cardinality is unbounded, use `with_group_totals`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_index
from tillroll.functions.numbers import as_double, percent, ratio
from tillroll.functions.text import is_non_empty
from tillroll.master_data.stores import UNKNOWN, branch_join_keys
from tillroll.models import facts
from tillroll.models.measures import (
    count_buyers,
    has_month,
    is_branded,
    sum_spend,
    sum_spend_if,
    count_trips,
)
from tillroll.operators.aggregates import with_group_totals
from tillroll.operators.ranking import with_rank


def _share_within(*keys: str) -> Column:
    return percent("total_spend", F.sum("total_spend").over(Window.partitionBy(*keys)))


def _filter_known_retailers(purchases: DataFrame, stores: DataFrame) -> DataFrame:
    return facts.with_store(purchases.filter(has_month()), stores).dropna(
        subset="retailer_group"
    )


def brand_performance(purchases: DataFrame, panel_sizes: DataFrame) -> DataFrame:
    """Compute unrounded reach, spend, units and category share by month, category, store and brand."""
    market_keys = ["year_month", "granular_category"]
    brand_metrics = (
        purchases.filter(has_month())
        .groupBy(*market_keys, "store_name", "brand_name")
        .agg(
            count_buyers().alias("unique_buyers"),
            sum_spend().alias("total_spend"),
            F.sum("quantity").alias("total_units"),
        )
    )
    return (
        with_group_totals(
            brand_metrics, market_keys, F.sum("total_spend").alias("market_spend")
        )
        .filter(is_branded())
        .transform(facts.with_panel_size, panel_sizes)
        .select(
            *market_keys,
            "store_name",
            "brand_name",
            "unique_buyers",
            percent("unique_buyers", "panel_size").alias("penetration_pct"),
            as_double("total_spend"),
            "total_units",
            percent("total_spend", "market_spend").alias("category_share_pct"),
        )
    )


def manufacturer_share(
    purchases: DataFrame, panel_sizes: DataFrame, brand_master: DataFrame
) -> DataFrame:
    """Compute each manufacturer's monthly reach and share of total parent category spend."""
    market_keys = ["year_month", "parent_category"]
    return (
        facts.with_brand(purchases.filter(has_month()), brand_master)
        .groupBy(*market_keys, "manufacturer")
        .agg(
            F.count_distinct("brand_name").alias("brand_count"),
            count_buyers().alias("unique_buyers"),
            sum_spend().alias("total_spend"),
        )
        .withColumn("share_pct", _share_within(*market_keys))
        .filter(is_non_empty("manufacturer"))
        .transform(facts.with_panel_size, panel_sizes)
        .select(
            *market_keys,
            "manufacturer",
            "brand_count",
            "unique_buyers",
            percent("unique_buyers", "panel_size").alias("penetration_pct"),
            as_double("total_spend"),
            "share_pct",
        )
    )


def private_label_share(
    purchases: DataFrame, stores: DataFrame, brand_master: DataFrame
) -> DataFrame:
    """Compare private label spend, buyers and price with manufacturer brands per retailer group."""
    is_private_label = F.col("is_private_label")
    market_keys = ["year_month", "parent_category", "retailer_group"]
    valid_price = F.when(F.col("unit_price") > 0, F.col("unit_price"))
    prices = {
        "private": F.when(is_private_label, valid_price),
        "maker": F.when(~is_private_label, valid_price),
    }
    buyer_metrics = (
        facts.with_brand(_filter_known_retailers(purchases, stores), brand_master)
        .groupBy(*market_keys, "user_key")
        .agg(
            sum_spend().alias("spend"),
            sum_spend_if(is_private_label).alias("private_spend"),
            F.bool_or(is_private_label).alias("bought_private"),
            *[
                F.sum(price).alias(f"{brand_type}_price_sum")
                for brand_type, price in prices.items()
            ],
            *[
                F.count(price).alias(f"{brand_type}_prices")
                for brand_type, price in prices.items()
            ],
        )
    )

    def mean_price(brand_type: str) -> Column:
        return ratio(F.sum(f"{brand_type}_price_sum"), F.sum(f"{brand_type}_prices"))

    return buyer_metrics.groupBy(*market_keys).agg(
        F.sum("spend").cast("double").alias("total_spend"),
        F.count("*").alias("unique_buyers"),
        F.sum("private_spend").cast("double").alias("private_label_spend"),
        F.count_if("bought_private").alias("private_label_buyers"),
        percent(F.sum("private_spend"), F.sum("spend")).alias(
            "private_label_share_pct"
        ),
        ratio(mean_price("private"), mean_price("maker")).alias("price_ratio"),
    )


def penetration_by_retailer(purchases: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute brand penetration among each retailer group's shoppers and its share of brand sales."""
    retailer_keys = ["year_month", "retailer_group"]
    line_items = _filter_known_retailers(purchases, stores)
    shopper_counts = line_items.groupBy(*retailer_keys).agg(
        count_buyers().alias("retailer_shoppers")
    )
    return (
        line_items.filter(is_branded())
        .groupBy(*retailer_keys, "brand_name")
        .agg(count_buyers().alias("unique_buyers"), sum_spend().alias("total_spend"))
        .join(shopper_counts, retailer_keys)
        .select(
            *retailer_keys,
            "brand_name",
            "unique_buyers",
            "retailer_shoppers",
            percent("unique_buyers", "retailer_shoppers").alias("penetration_pct"),
            as_double("total_spend"),
            _share_within("year_month", "brand_name").alias("retailer_share_pct"),
        )
    )


def share_trend(purchases: DataFrame) -> DataFrame:
    """Compute monthly brand share and rank by parent category, with shares 1 and 12 months earlier."""
    market_keys = ["year_month", "parent_category"]
    dated_purchases = purchases.filter(has_month())
    brand_spend = dated_purchases.groupBy(*market_keys, "brand_name").agg(
        sum_spend().alias("total_spend")
    )
    brand_shares = (
        with_group_totals(
            brand_spend, market_keys, F.sum("total_spend").alias("market_spend")
        )
        .filter(is_branded())
        .withColumn("share_pct", percent("total_spend", "market_spend"))
    )
    month = month_index(F.col("year_month").cast("date"))
    brand_window = Window.partitionBy("parent_category", "brand_name").orderBy(month)

    def lagged_share(months: int) -> Column:
        return F.max("share_pct").over(brand_window.rangeBetween(-months, -months))

    return with_rank(brand_shares, market_keys, "total_spend").select(
        *market_keys,
        "brand_name",
        as_double("total_spend"),
        "share_pct",
        "rank_no",
        lagged_share(1).alias("prev_month_share_pct"),
        lagged_share(12).alias("prev_year_share_pct"),
    )


def regional_share(
    purchases: DataFrame,
    raw_receipts: DataFrame,
    branch_locations: DataFrame,
    stores: DataFrame,
) -> DataFrame:
    """Compute retailer group share per month and province, using 'Unknown' for unmatched values."""
    branch_keys = ["store_name", "store_branch"]
    provinces = branch_locations.select(
        *branch_keys, F.trim("province").alias("province")
    )
    receipt_provinces = (
        raw_receipts.select(F.col("id").alias("receipt_id"), *branch_join_keys())
        .join(provinces.filter(is_non_empty("province")), branch_keys)
        .select("receipt_id", "province")
    )
    return (
        facts.with_store(purchases.filter(has_month()), stores)
        .join(receipt_provinces, "receipt_id", "left")
        .fillna(UNKNOWN, ["province", "retailer_group"])
        .groupBy("year_month", "province", "retailer_group")
        .agg(
            count_buyers().alias("unique_buyers"),
            count_trips().alias("total_receipts"),
            sum_spend().alias("total_spend"),
        )
        .withColumn("share_pct", _share_within("year_month", "province"))
        .withColumn("total_spend", as_double("total_spend"))
    )
