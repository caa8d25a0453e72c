"""Buyer reach: non-additive distinct counts for subtotals and multi-month periods."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import HISTORY_MONTHS
from tillroll.functions.dates import (
    month_range_bounds,
    month_index,
    month_label,
    month_start,
    trailing_months,
    quarter_label,
)
from tillroll.functions.numbers import percent, ratio
from tillroll.models import facts
from tillroll.models.measures import has_month, is_branded, sum_spend
from tillroll.operators import bitmaps
from tillroll.operators.aggregates import compute_rolling_distinct_counts

CATEGORY_PATH = ["group_name", "parent_category", "granular_category"]
CATEGORY_LEVELS = ["total", "group", "parent", "granular"]
ROLLING_MONTHS = (3, 12)
# A buyer sketch has at most 2**14 registers (16 kB), giving a standard error of 0.8%.
SKETCH_PRECISION = 14
PERIOD = ["period_kind", "period_name"]


def _first_level(partition_keys: list[str]) -> Column:
    """Return the coarsest hierarchy level at which a row is a first occurrence in its partition."""
    window = Window.partitionBy(*partition_keys).orderBy(*CATEGORY_PATH)
    level = F.when(F.row_number().over(window) == 1, 0)
    for depth, name in enumerate(CATEGORY_PATH, start=1):
        level = level.when(~F.lag(name).over(window).eqNullSafe(F.col(name)), depth)
    return level


def category_rollup(
    purchases: DataFrame,
    panel_sizes: DataFrame,
    stores: DataFrame,
    dim_category: DataFrame,
) -> DataFrame:
    """Compute monthly subtotals at each hierarchy level, overall and per retailer group.

    Two distinct counts at eight grains would expand each line item into 24 rows. Instead, flag the
    first occurrence of each buyer and receipt at each level. The flags are additive like spend, so
    every grain is rolled up from the finest-grained aggregates rather than from the line items.
    """
    group_keys = ["year_month", *CATEGORY_PATH, "retailer_group"]
    member_keys = ["year_month", "is_trip", "member"]
    base_aggregates = (
        facts.with_store(purchases.filter(has_month()), stores)
        .transform(facts.with_category_group, dim_category)
        .select(
            "*",
            F.posexplode(F.array("user_key", "receipt_id")).alias("is_trip", "member"),
        )
        .groupBy(*group_keys, "is_trip", "member")
        .agg(sum_spend().alias("spend"))
        .withColumn("first_overall", _first_level(member_keys))
        .withColumn("first_at_retailer", _first_level([*member_keys, "retailer_group"]))
        .groupBy(*group_keys, "is_trip", "first_overall", "first_at_retailer")
        .agg(F.count("*").alias("members"), F.sum("spend").alias("spend"))
    )

    depth = F.col("depth")
    is_trip = F.col("is_trip") == 1
    by_retailer = F.col("store_level") == "retailer"
    first_level = F.when(by_retailer, F.col("first_at_retailer")).otherwise(
        F.col("first_overall")
    )
    first_occurrence_count = F.when(first_level <= depth, F.col("members"))
    return (
        base_aggregates.select(
            "*", F.posexplode(F.lit(CATEGORY_LEVELS)).alias("depth", "category_level")
        )
        .withColumn("store_level", F.explode(F.lit(["all", "retailer"])))
        .groupBy(
            "year_month",
            "category_level",
            "store_level",
            *[
                F.when(depth > i, F.col(name)).alias(name)
                for i, name in enumerate(CATEGORY_PATH)
            ],
            F.when(by_retailer, F.col("retailer_group")).alias("retailer_group"),
        )
        .agg(
            F.sum(F.when(~is_trip, first_occurrence_count)).alias("unique_buyers"),
            F.sum(F.when(is_trip, first_occurrence_count)).alias("total_trips"),
            F.sum(F.when(is_trip, F.col("spend"))).cast("double").alias("total_spend"),
        )
        .transform(facts.with_panel_size, panel_sizes)
        .withColumn("penetration_pct", percent("unique_buyers", "panel_size"))
        .drop("panel_size")
    )


def rolling_penetration(
    fact: DataFrame,
    as_of: date,
    window_lengths: Sequence[int] = ROLLING_MONTHS,
    history_months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Compute brand penetration and frequency over rolling windows ending in each recent month."""
    fact = facts.filter_date_range(
        fact,
        *month_range_bounds(
            trailing_months(as_of, history_months + max(window_lengths) - 1)
        ),
    )
    window_args = (
        month_index("date_key"),
        trailing_months(as_of, history_months),
        window_lengths,
    )
    panel_sizes = compute_rolling_distinct_counts(
        fact, [], {"panel_size": "user_key"}, *window_args
    )
    brand_counts = compute_rolling_distinct_counts(
        fact.filter(is_branded()),
        ["brand_name"],
        {"unique_buyers": "user_key", "trips": "receipt_id"},
        *window_args,
    )
    # Panel sizes are safe to broadcast: one row per window, regardless of input size.
    return brand_counts.join(
        F.broadcast(panel_sizes), ["window_length", "window_end"]
    ).select(
        month_label(month_start("window_end")).alias("end_month"),
        F.col("window_length").alias("window_months"),
        "brand_name",
        "unique_buyers",
        "panel_size",
        percent("unique_buyers", "panel_size").alias("penetration_pct"),
        ratio("trips", "unique_buyers").alias("purchase_frequency"),
    )


def monthly_buyer_sketches(purchases: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of buyers per month and brand; a null brand means unbranded."""
    brand = F.when(is_branded(), F.col("brand_name")).alias("brand_name")
    return (
        purchases.filter(has_month())
        .groupBy("year_month", brand)
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("user_key", SKETCH_PRECISION).alias("buyer_sketch"),
        )
    )


def _explode_periods(monthly_df: DataFrame) -> DataFrame:
    """Explode each row into three periods: its month, its quarter and all time."""
    period_names = F.array(
        "year_month", quarter_label(F.col("year_month").cast("date")), F.lit("all")
    )
    periods = F.map_from_arrays(F.lit(["month", "quarter", "all"]), period_names)
    return monthly_df.select("*", F.explode(periods).alias(*PERIOD))


def reach_from_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate monthly, quarterly and all-time buyer counts and panel size."""
    period_sketches = _explode_periods(sketches)
    estimate = F.hll_sketch_estimate(F.hll_union_agg("buyer_sketch"))
    return (
        period_sketches.filter(is_branded())
        .groupBy(*PERIOD, "brand_name")
        .agg(F.sum("line_count").alias("line_count"), estimate.alias("approx_buyers"))
        .join(
            period_sketches.groupBy(*PERIOD).agg(estimate.alias("approx_panel_size")),
            PERIOD,
        )
    )


def monthly_buyer_bitmaps(purchases: DataFrame, raw_users: DataFrame) -> DataFrame:
    """Build exact buyer bitmaps per month and brand, using dense IDs that do not expose accounts."""
    buyer_ids = bitmaps.assign_dense_ids(
        facts.user_keys(raw_users).select("user_key"), "buyer_no"
    )
    purchases_with_ids = purchases.filter(has_month()).join(buyer_ids, "user_key")
    return bitmaps.build_bitmaps(
        purchases_with_ids, ["year_month", "brand_name"], "buyer_no"
    )


def reach_from_bitmaps(buyer_bitmaps: DataFrame) -> DataFrame:
    """Merge bitmaps to get exact monthly, quarterly and all-time buyer counts and penetration."""
    period_bitmaps = _explode_periods(buyer_bitmaps)
    return (
        bitmaps.count_bitmap_members(
            period_bitmaps.filter(is_branded()),
            [*PERIOD, "brand_name"],
            "unique_buyers",
        )
        .join(
            bitmaps.count_bitmap_members(period_bitmaps, PERIOD, "panel_size"), PERIOD
        )
        .withColumn("penetration_pct", percent("unique_buyers", "panel_size"))
    )
