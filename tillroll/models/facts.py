"""The purchase fact table and the joins that enrich it with dimension attributes.

The `with_...` joins need only their join key, so marts aggregate first and join attributes to
the much smaller result. Only tables whose size is bounded by the calendar get a broadcast hint.
Spark auto-broadcasts any other lookup that is under the session's threshold, and otherwise falls
back to a shuffle join that splits skewed keys.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import CALENDAR_END, CALENDAR_START
from tillroll.functions.dates import calendar_month
from tillroll.functions.numbers import null_to_false
from tillroll.functions.text import is_non_empty, or_empty
from tillroll.models.dimensions import UNIT_WEIGHT, user_key
from tillroll.operators import sieve

CALENDAR_ATTRIBUTES = (
    "year_month",
    "year",
    "month_number",
    "month_name",
    "quarter_number",
    "week_of_year",
    "is_weekend",
    "is_holiday",
)
STORE_ATTRIBUTES = ("retailer_group", "store_type", "is_discounter")
BRAND_ATTRIBUTES = ("is_private_label", "brand_retailer_owner", "manufacturer")


def user_keys(raw_users: DataFrame) -> DataFrame:
    """Map each known `user_id` to its `user_key`."""
    return raw_users.select(F.col("id").alias("user_id"), user_key("id"))


def build_fact_transactions(staged_lines: DataFrame, raw_users: DataFrame) -> DataFrame:
    """Build one fact row per staged line of a known panelist, using their surrogate key."""
    known_users = user_keys(raw_users)
    default_key = user_key("user_id")
    return select_fact_columns(
        sieve.join_with_defaults(
            staged_lines, known_users, "user_id", "inner", user_key=default_key
        )
    )


def select_fact_columns(keyed_lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Project staged lines that already have a `user_key` to the fact schema plus `extra_cols`."""
    return keyed_lines.select(
        "transaction_id",
        F.col("transaction_date").alias("date_key"),
        "store_name",
        F.col("normalized_brand").alias("brand_name"),
        "granular_category",
        "parent_category",
        "user_key",
        "receipt_id",
        "item_price",
        "quantity",
        "unit_price",
        "price_per_unit_measure",
        "health_score",
        "weight_or_volume",
        "unit_of_measure",
        "is_premium",
        "is_discount",
        "item_name",
        "normalized_name",
        F.lit(UNIT_WEIGHT).alias("panel_weight"),
        "created_at",
        *extra_cols,
    )


def with_month(rows: DataFrame) -> DataFrame:
    """Derive the reporting month from `date_key` without a join."""
    return rows.withColumn("year_month", calendar_month("date_key"))


def filter_date_range(rows: DataFrame, start: date, end: date = date.max) -> DataFrame:
    """Filter to an inclusive date range, pruning the month partitions of a stored fact table."""
    rows = rows.filter(F.col("date_key").between(start, end))
    if "year_month" not in rows.columns:
        return rows
    month = F.col("year_month")
    in_range = month.between(f"{start:%Y-%m}", f"{end:%Y-%m}")
    exceeds_calendar = start < CALENDAR_START or end > CALENDAR_END
    return rows.filter(in_range | month.isNull() if exceeds_calendar else in_range)


def with_calendar(rows: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Add calendar attributes by `date_key`, broadcasting the 2,557-day calendar."""
    days = dim_time.select("date_key", *CALENDAR_ATTRIBUTES)
    return rows.join(F.broadcast(days), "date_key", "left")


def with_panel_size(rows: DataFrame, panel_sizes: DataFrame) -> DataFrame:
    """Add `panel_size` by `year_month` (at most 84 months); null if the month is null."""
    return rows.join(F.broadcast(panel_sizes), "year_month", "left")


def with_store(rows: DataFrame, stores: DataFrame) -> DataFrame:
    """Add store attributes by `store_name`; null for unknown chains."""
    return rows.join(
        stores.select("store_name", *STORE_ATTRIBUTES), "store_name", "left"
    )


def with_category_group(rows: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Add `group_name` by `granular_category`, leaving the row's parent category unchanged."""
    groups = dim_category.select("granular_category", "group_name")
    return rows.join(groups, "granular_category", "left")


def with_brand(rows: DataFrame, brand_master: DataFrame) -> DataFrame:
    """Add brand ownership attributes: defaults for unlisted brands, null for unbranded rows."""
    ownership = brand_master.select(
        F.col("master_brand").alias("brand_name"),
        "is_private_label",
        F.col("retailer_owner").alias("brand_retailer_owner"),
        "manufacturer",
    )
    has_brand = is_non_empty("brand_name")
    return rows.join(ownership, "brand_name", "left").withColumns(
        {
            "is_private_label": F.when(has_brand, null_to_false("is_private_label")),
            "brand_retailer_owner": F.when(has_brand, or_empty("brand_retailer_owner")),
            "manufacturer": F.when(has_brand, or_empty("manufacturer")),
        }
    )


def enrich_transactions(
    fact: DataFrame,
    dim_time: DataFrame,
    stores: DataFrame,
    brand_master: DataFrame,
    dim_category: DataFrame,
) -> DataFrame:
    """Enrich each fact row with calendar, store, brand and category attributes."""
    enriched = with_calendar(fact, dim_time)
    enriched = with_store(enriched, stores)
    enriched = with_brand(enriched, brand_master)
    return with_category_group(enriched, dim_category).select(
        "transaction_id",
        "date_key",
        "receipt_id",
        "user_key",
        "item_price",
        "quantity",
        "unit_price",
        "price_per_unit_measure",
        "health_score",
        "is_premium",
        "is_discount",
        "panel_weight",
        *CALENDAR_ATTRIBUTES,
        "store_name",
        *STORE_ATTRIBUTES,
        "brand_name",
        *BRAND_ATTRIBUTES,
        "granular_category",
        "parent_category",
        "group_name",
    )
