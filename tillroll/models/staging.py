"""Staging models that clean, rename and filter the raw tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import null_to_false
from tillroll.functions.text import is_non_empty, trim_columns
from tillroll.operators import sieve
from tillroll.operators.aggregates import compute_modes_and_means
from tillroll.operators.ranking import first_per_group

# Maps category codes from early app versions to their current parent categories.
LEGACY_CATEGORIES = {
    "ALCOHOL": "Alcohol (Beer, Cider, Wine, Whisky, Vodka, Gin, Cava, Champagne)",
    "MEAT_FISH": "Meat & Poultry (Raw)",
}

# Categories of line items that are discounts or deposits rather than products.
NON_PRODUCT_PARENTS = ("Promos & Discounts", "Deposits (Statiegeld/Vidange)")
NON_PRODUCT_CATEGORIES = (
    "Discount",
    "Coupon",
    "Loyalty Discount",
    "Promotional Offer",
    "Multi-Buy Deal",
    "Bottle Deposit",
    "Can Deposit",
    "Crate Deposit",
    "Deposit Refund",
)


def has_status(status: str) -> Column:
    """Check whether a raw receipt's uppercased status equals `status`."""
    return F.upper("status") == status


def is_product_category() -> Column:
    """Check that both category columns describe a product. Never true if either is null."""
    is_excluded_parent = F.col("parent_category").isin(*NON_PRODUCT_PARENTS)
    return ~(
        is_excluded_parent | F.col("granular_category").isin(*NON_PRODUCT_CATEGORIES)
    )


def is_product_line() -> Column:
    """Check whether a cleaned line item is a product purchase."""
    return ~F.col("is_deposit") & is_product_category()


def clean_line_items(raw_line_items: DataFrame, *extra_cols: Column) -> DataFrame:
    """Trim text, fill in defaults and migrate legacy category codes, keeping all line items.

    `extra_cols` are evaluated against the raw input and appended to the output.
    """
    parent_category = F.trim("category")
    for code, label in LEGACY_CATEGORIES.items():
        parent_category = F.when(F.col("category") == code, label).otherwise(
            parent_category
        )
    return raw_line_items.select(
        F.col("id").alias("transaction_id"),
        "user_id",
        "receipt_id",
        *trim_columns("store_name", "item_name"),
        "item_price",
        F.coalesce("quantity", F.lit(1)).alias("quantity"),
        "unit_price",
        *trim_columns("normalized_name", "normalized_brand"),
        *[
            null_to_false(flag).alias(flag)
            for flag in ("is_premium", "is_discount", "is_deposit")
        ],
        parent_category.alias("parent_category"),
        *trim_columns("granular_category"),
        "health_score",
        *trim_columns("unit_of_measure"),
        "weight_or_volume",
        "price_per_unit_measure",
        F.col("date").alias("transaction_date"),
        "created_at",
        *extra_cols,
    )


def get_product_lines(raw_line_items: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return the cleaned product line items, regardless of receipt status."""
    return clean_line_items(raw_line_items, *extra_cols).filter(is_product_line())


def completed_receipt_ids(raw_receipts: DataFrame) -> DataFrame:
    """Return the `receipt_id` of every completed receipt."""
    return raw_receipts.filter(has_status("COMPLETED")).select(
        F.col("id").alias("receipt_id")
    )


def filter_by_completed_receipts(
    line_items: DataFrame, raw_receipts: DataFrame
) -> DataFrame:
    """Keep the line items whose receipt exists and is completed."""
    completed_ids = completed_receipt_ids(raw_receipts)
    return sieve.join_with_defaults(
        line_items, completed_ids, "receipt_id", "left_semi"
    ).select(*line_items.columns)


def stage_transactions(
    raw_line_items: DataFrame, raw_receipts: DataFrame, *extra_cols: Column
) -> DataFrame:
    """Return the cleaned product line items of completed receipts."""
    return filter_by_completed_receipts(
        get_product_lines(raw_line_items, *extra_cols), raw_receipts
    )


def receipts(raw_receipts: DataFrame) -> DataFrame:
    """Return the cleaned headers of completed receipts."""
    return raw_receipts.filter(has_status("COMPLETED")).select(
        F.col("id").alias("receipt_id"),
        "user_id",
        *trim_columns("store_name"),
        "receipt_date",
        *trim_columns("receipt_time"),
        "total_amount",
        *trim_columns("payment_method"),
        F.coalesce("total_savings", F.lit(0.0)).alias("total_savings"),
        *trim_columns("store_branch"),
        F.upper("status").alias("status"),
        *trim_columns("source"),
        "created_at",
    )


def get_latest_profiles(raw_profiles: DataFrame) -> DataFrame:
    """Return the latest profile for each `firebase_uid`, with gender normalized."""
    newest_first = [F.desc_nulls_last("created_at"), F.desc("id")]
    return (
        first_per_group(raw_profiles, ["user_id"], newest_first)
        .drop("id", "updated_at")
        .withColumnsRenamed(
            {"user_id": "firebase_uid", "created_at": "profile_created_at"}
        )
        .withColumn("gender", F.trim(F.upper("gender")))
    )


def stage_users(raw_users: DataFrame, raw_profiles: DataFrame) -> DataFrame:
    """Join users to their latest profile. Profiles reference `firebase_uid`, not the account ID."""
    return raw_users.join(
        get_latest_profiles(raw_profiles), "firebase_uid", "left"
    ).select(
        F.col("id").alias("user_id"),
        "firebase_uid",
        "email",
        "gender",
        F.col("created_at").alias("user_created_at"),
        "profile_created_at",
    )


def stage_feed_brands(feed_products: DataFrame) -> DataFrame:
    """Return one row per feed brand with its product count and most common product attributes."""
    branded_products = feed_products.filter(is_non_empty("primary_brand"))
    attribute_cols = ["nutriscore", "nova_group", "off_category"]
    return compute_modes_and_means(
        branded_products, ["primary_brand"], attribute_cols
    ).select(
        F.col("primary_brand").alias("brand_name"),
        F.col("row_count").alias("product_count"),
        F.col("nutriscore").alias("typical_nutriscore"),
        F.col("nova_group").alias("typical_nova_group"),
        F.col("off_category").alias("typical_category"),
    )


def stage_store_locations(map_locations: DataFrame) -> DataFrame:
    """Return the store locations that have coordinates, with text columns trimmed."""
    return map_locations.filter(
        F.col("lat").isNotNull() & F.col("lng").isNotNull()
    ).select(
        "osm_id",
        "osm_type",
        *trim_columns("store_name", "branch", "brand"),
        F.col("lat").alias("latitude"),
        F.col("lng").alias("longitude"),
        *trim_columns(
            "street", "housenumber", "postcode", "city", "province", "opening_hours"
        ),
    )
