"""Buyer analytics: demographic profiles, cross-shopping and sources of brand growth.

Lines are pre-aggregated to one row per panelist and brand or retailer to avoid skew in later
steps, even when a single account has a third of all lines.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import CALENDAR_START
from tillroll.functions.dates import month_index, month_start, quarter_label
from tillroll.functions.numbers import as_double, or_zero, percent
from tillroll.models import facts, staging
from tillroll.models.dimensions import user_key
from tillroll.models.measures import has_month, is_branded, sum_spend
from tillroll.operators.aggregates import with_group_totals
from tillroll.operators.joins import aggregate_for_skew_join
from tillroll.storage.scratch import as_table

DEMOGRAPHIC_COLUMNS = ["gender", "age_range", "household_size"]
UNKNOWN = "unknown"


def cross_shopping(purchases_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Return monthly shopper overlap and share of wallet for each pair of retailer groups.

    Each panelist's monthly array is bounded by the manually maintained list of retailer groups.
    Panelists with the same set of groups are aggregated before it is exploded into pairs.
    """
    wallets_df = (
        facts.with_store(purchases_df.filter(has_month()), stores_df)
        .dropna(subset="retailer_group")
        .groupBy("year_month", "user_key", F.col("retailer_group").alias("other_group"))
        .agg(sum_spend().alias("spend"))
        .groupBy("year_month", "user_key")
        .agg(
            F.sort_array(F.collect_list(F.struct("other_group", "spend"))).alias(
                "wallet"
            )
        )
    )
    retailer_pairs_df = (
        wallets_df.select(
            "year_month", F.col("wallet.other_group").alias("mix"), F.inline("wallet")
        )
        .groupBy("year_month", "mix", "other_group")
        .agg(F.count("*").alias("shoppers"), F.sum("spend").alias("spend"))
        .withColumn("retailer_group", F.explode("mix"))
        .groupBy("year_month", "retailer_group", "other_group")
        .agg(
            F.sum("shoppers").alias("shared_shoppers"),
            F.sum("spend").alias("spend_at_other"),
        )
    )
    # A group's largest overlap is with itself, so the maximum is its total shopper count.
    retailer_window = Window.partitionBy("year_month", "retailer_group")
    retailer_shoppers = F.max("shared_shoppers").over(retailer_window)
    return retailer_pairs_df.select(
        "year_month",
        "retailer_group",
        "other_group",
        retailer_shoppers.alias("retailer_shoppers"),
        "shared_shoppers",
        percent("shared_shoppers", retailer_shoppers).alias("overlap_pct"),
        as_double("spend_at_other"),
        percent("spend_at_other", F.sum("spend_at_other").over(retailer_window)).alias(
            "wallet_pct"
        ),
    )


def profile(
    purchases_df: DataFrame, raw_users: DataFrame, raw_profiles: DataFrame, as_of: date
) -> DataFrame:
    """Compare each brand's quarterly buyers with all category buyers on `DEMOGRAPHIC_COLUMNS`."""
    market_keys = ["year_quarter", "parent_category"]
    segment_keys = ["attribute", "segment"]
    brand_keys = [*market_keys, "brand_name"]
    profiles_df = staging.get_latest_profiles(raw_profiles)
    profiles_df = raw_users.join(profiles_df, "firebase_uid").select(
        user_key("id"), *DEMOGRAPHIC_COLUMNS
    )
    segment_labels = {
        name: F.coalesce(
            F.nullif(F.trim(F.col(name).cast("string")), F.lit("")), F.lit(UNKNOWN)
        )
        for name in DEMOGRAPHIC_COLUMNS
    }
    # Also roll every line up into a null brand, which represents the category total.
    rollup_brands = F.array_distinct(
        F.array(F.when(is_branded(), F.col("brand_name")), F.lit(None))
    )
    segments_df = (
        facts.filter_date_range(purchases_df, CALENDAR_START, as_of)
        .withColumn("year_quarter", quarter_label("date_key"))
        .withColumn("brand_name", F.explode(rollup_brands))
        .groupBy(*brand_keys, "user_key")
        .agg(or_zero(sum_spend()).alias("spend"))
        .join(profiles_df, "user_key", "left")
        .withColumns(segment_labels)
        .unpivot([*brand_keys, "spend"], DEMOGRAPHIC_COLUMNS, *segment_keys)
        .groupBy(*brand_keys, *segment_keys)
        .agg(F.count("*").alias("unique_buyers"), F.sum("spend").alias("total_spend"))
    )
    total_buyers = F.sum("unique_buyers").alias("all_buyers")
    shares_df = with_group_totals(segments_df, [*brand_keys, "attribute"], total_buyers)
    shares_df = shares_df.withColumn(
        "buyer_pct", percent("unique_buyers", "all_buyers")
    )
    category_shares_df = shares_df.filter(F.isnull("brand_name")).select(
        *market_keys, *segment_keys, "buyer_pct"
    )
    category_shares_df = category_shares_df.toDF(
        *market_keys, *segment_keys, "category_buyer_pct"
    )
    return (
        shares_df.dropna(subset="brand_name")
        .join(category_shares_df, [*market_keys, *segment_keys])
        .select(
            *brand_keys,
            *segment_keys,
            "unique_buyers",
            as_double("total_spend"),
            "buyer_pct",
            "category_buyer_pct",
            percent("buyer_pct", "category_buyer_pct").alias("affinity_index"),
        )
    )


def _buyer_type(previous_quarter: Column, current_quarter: Column) -> Column:
    def is_inactive(active_quarters: Column | str, quarter: Column) -> Column:
        return ~F.array_contains(active_quarters, quarter)

    purchase_quarters = F.map_keys("spends")
    return (
        F.when(is_inactive("in_panel", previous_quarter), "joined_panel")
        .when(is_inactive("in_panel", current_quarter), "left_panel")
        .when(is_inactive("in_category", previous_quarter), "entered_category")
        .when(is_inactive("in_category", current_quarter), "left_category")
        .when(is_inactive(purchase_quarters, previous_quarter), "won")
        .when(is_inactive(purchase_quarters, current_quarter), "lost")
        .otherwise("retained")
    )


def growth_sources(purchases_df: DataFrame, as_of: date) -> DataFrame:
    """Decompose each brand's quarter-over-quarter change in spend by buyer type.

    Summing `growth_points` across buyer types gives the brand's percentage growth. Consecutive
    quarters are compared only if the panel has purchases in both.
    """
    brand_keys = ["parent_category", "brand_name"]
    shopper_keys = ["user_key", "parent_category"]
    quarter = F.col("quarter")
    distinct_quarters = F.collect_set("quarter")
    spend_df = as_table(
        facts.filter_date_range(purchases_df, CALENDAR_START, as_of)
        .filter(F.col("item_price") > 0)
        .groupBy(
            "user_key",
            *brand_keys,
            F.floor(month_index("date_key") / 3).alias("quarter"),
        )
        .agg(sum_spend().alias("spend"))
    )
    buyer_history_df = (
        spend_df.filter(is_branded())
        .groupBy("user_key", *brand_keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("quarter", "spend"))).alias(
                "spends"
            )
        )
        .join(
            spend_df.groupBy(*shopper_keys).agg(distinct_quarters.alias("in_category")),
            shopper_keys,
        )
        .join(
            aggregate_for_skew_join(
                spend_df, "user_key", distinct_quarters.alias("in_panel")
            ),
            "user_key",
        )
    )
    active_quarters = {q for (q,) in spend_df.select("quarter").distinct().collect()}
    purchase_quarters = F.map_keys("spends")
    comparison_quarters = F.array_union(
        purchase_quarters, F.transform(purchase_quarters, lambda q: q + 1)
    )
    buyer_types_df = (
        buyer_history_df.withColumn("quarter", F.explode(comparison_quarters))
        .filter(quarter.isin([q for q in active_quarters if q - 1 in active_quarters]))
        .groupBy(
            "quarter",
            *brand_keys,
            _buyer_type(quarter - 1, quarter).alias("buyer_type"),
        )
        .agg(
            F.count("*").alias("unique_buyers"),
            or_zero(F.sum(F.try_element_at("spends", quarter - 1))).alias(
                "previous_spend"
            ),
            or_zero(F.sum(F.try_element_at("spends", quarter))).alias("current_spend"),
        )
    )
    previous_total = F.sum("previous_spend").over(
        Window.partitionBy("quarter", *brand_keys)
    )
    return buyer_types_df.select(
        quarter_label(month_start((3 * quarter).cast("int"))).alias("year_quarter"),
        *brand_keys,
        "buyer_type",
        "unique_buyers",
        as_double("previous_spend"),
        as_double("current_spend"),
        percent(F.col("current_spend") - F.col("previous_spend"), previous_total).alias(
            "growth_points"
        ),
    )
