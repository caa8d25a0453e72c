"""Conformed dimensions: time, store, brand, category and panelist.

Each has exactly one row per key, so joining it to the fact table never double-counts spend.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import ACTIVE_DAYS, CALENDAR_END, CALENDAR_START
from tillroll.functions import ColumnOrName, as_column
from tillroll.functions.dates import month_label
from tillroll.functions.numbers import null_to_false, or_zero
from tillroll.functions.text import is_non_empty, or_empty
from tillroll.models import staging
from tillroll.operators.aggregates import compute_modes_and_means
from tillroll.operators.ranking import first_per_group

# Panelists are unweighted in the warehouse; census weights are stored in a separate table.
UNIT_WEIGHT = 1.0


def user_key(user_id: ColumnOrName) -> Column:
    """Return the panelist surrogate key used in the fact table and all deliveries."""
    return F.md5(user_id).alias("user_key")


def is_active(last_purchase_date: ColumnOrName, as_of: date) -> Column:
    """Return whether the last purchase was at most `ACTIVE_DAYS` days before `as_of`."""
    return null_to_false(
        as_column(last_purchase_date) >= as_of - timedelta(days=ACTIVE_DAYS)
    )


def ownership_columns() -> list[Column]:
    """Return the three ownership columns, with defaults for missing brand master values."""
    return [
        null_to_false("is_private_label").alias("is_private_label"),
        or_empty("retailer_owner").alias("retailer_owner"),
        or_empty("manufacturer").alias("manufacturer"),
    ]


def date_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Generate one `date_key` per day from `start` to `end`, inclusive."""
    offsets = spark.range((end - start).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_key")
    )


def build_dim_time(
    holidays: DataFrame, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build the time dimension with ISO weeks, period boundaries, weekends and public holidays."""
    unique_holidays = first_per_group(holidays, ["holiday_date"], ["line_no"])
    day = F.col("date_key")
    iso_weekday = F.weekday(day) + 1
    days = date_spine(holidays.sparkSession, start, end)
    return days.join(unique_holidays, day == F.col("holiday_date"), "left").select(
        day,
        iso_weekday.alias("day_of_week"),
        F.date_format(day, "EEEE").alias("day_of_week_name"),
        F.dayofmonth(day).alias("day_of_month"),
        F.dayofyear(day).alias("day_of_year"),
        F.weekofyear(day).alias("week_of_year"),
        F.weekofyear(day).alias("iso_week_of_year"),
        F.month(day).alias("month_number"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.quarter(day).alias("quarter_number"),
        F.year(day).alias("year"),
        F.trunc(day, "week").alias("week_start"),
        F.trunc(day, "month").alias("month_start"),
        F.last_day(day).alias("month_end"),
        F.trunc(day, "quarter").alias("quarter_start"),
        month_label(day).alias("year_month"),
        (iso_weekday >= 6).alias("is_weekend"),
        F.col("holiday_date").isNotNull().alias("is_holiday"),
        "holiday_name",
        "holiday_name_nl",
        "holiday_name_fr",
    )


def store(store_lookup: DataFrame, locations: DataFrame) -> DataFrame:
    """Build the store dimension, joining chains to their location summary case-insensitively."""
    chain_locations = locations.withColumn("chain", F.upper("store_name"))
    summary = compute_modes_and_means(
        chain_locations,
        ["chain"],
        ["city", "province"],
        averaged=["latitude", "longitude"],
    )
    return store_lookup.join(
        summary, F.upper("store_name") == F.col("chain"), "left"
    ).select(
        "store_name",
        "retailer_group",
        "store_type",
        "is_discounter",
        F.col("row_count").alias("location_count"),
        F.col("city").alias("typical_city"),
        F.col("province").alias("typical_province"),
        F.col("latitude").alias("avg_latitude"),
        F.col("longitude").alias("avg_longitude"),
    )


def build_dim_brand(
    brand_master: DataFrame, staged_lines: DataFrame, feed_products: DataFrame
) -> DataFrame:
    """Combine canonical and receipt-only brands, adding ownership and catalogue attributes."""
    purchased_brands = (
        staged_lines.select(F.col("normalized_brand").alias("brand_name"))
        .filter(is_non_empty("brand_name"))
        .distinct()
    )
    # Merge case variants of a brand name first; otherwise the join would fan out.
    catalogue = staging.stage_feed_brands(
        feed_products.withColumn("primary_brand", F.lower("primary_brand"))
    ).withColumnRenamed("brand_name", "lower_name")
    return (
        brand_master.withColumnRenamed("master_brand", "brand_name")
        .join(purchased_brands, "brand_name", "full")
        .join(catalogue, F.lower("brand_name") == F.col("lower_name"), "left")
        .select(
            "brand_name",
            *ownership_columns(),
            F.col("product_count").alias("off_product_count"),
            "typical_nutriscore",
            "typical_nova_group",
            F.col("typical_category").alias("off_category"),
        )
    )


def build_dim_category(category_hierarchy: DataFrame) -> DataFrame:
    """Build the category dimension: the three-level hierarchy of product categories."""
    return category_hierarchy.filter(staging.is_product_category())


def build_dim_user(
    staged_users: DataFrame, staged_lines: DataFrame, as_of: date
) -> DataFrame:
    """Build the panelist dimension with activity metrics, excluding name, email and login."""
    activity = staged_lines.groupBy("user_id").agg(
        F.count_distinct("receipt_id").alias("receipts"),
        F.count("*").alias("items"),
        F.min("transaction_date").alias("first_transaction_date"),
        F.max("transaction_date").alias("last_transaction_date"),
        F.count_distinct("store_name").alias("stores"),
    )
    return staged_users.join(activity, "user_id", "left").select(
        user_key("user_id"),
        "user_id",
        "gender",
        F.col("user_created_at").alias("signup_date"),
        or_zero("receipts").alias("total_receipts"),
        or_zero("items").alias("total_items"),
        "first_transaction_date",
        "last_transaction_date",
        or_zero("stores").alias("distinct_stores"),
        F.lit(UNIT_WEIGHT).alias("panel_weight"),
        is_active("last_transaction_date", as_of).alias("is_active"),
    )
