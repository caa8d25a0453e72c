"""Intermediate models between the fact and the marts: panel size, frequency and baseline prices."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.models.facts import filter_date_range
from tillroll.models.measures import count_buyers, is_branded
from tillroll.operators.aggregates import compute_price_statistics
from tillroll.operators.joins import spread

# Reference price grain: one baseline per brand, store and category.
PRICE_GROUP_KEY = ["brand_name", "store_name", "granular_category"]
PRICE_WINDOW_DAYS = 90
MIN_OBSERVATIONS = 3
# Target number of lines per task when counting trips, regardless of input size.
LINES_PER_TASK = 100_000


def monthly_panel_size(purchases: DataFrame) -> DataFrame:
    """Count panelists with at least one product line per month (the penetration denominator)."""
    return purchases.groupBy("year_month").agg(count_buyers().alias("panel_size"))


def purchase_frequency(purchases: DataFrame) -> DataFrame:
    """Compute shopping trips per buyer by month, category, store and brand.

    Nearly every line is a distinct trip, so map-side deduplication would hold a task's entire
    input in memory for no gain. Lines are repartitioned by group and buyer first instead.
    """
    group_cols = ["year_month", "granular_category", "store_name", "brand_name"]
    lines = purchases.filter(is_branded()).select(*group_cols, "user_key", "receipt_id")
    trips = spread(
        lines, *group_cols, "user_key", rows_per_task=LINES_PER_TASK
    ).distinct()
    return (
        trips.groupBy(*group_cols)
        .agg(count_buyers().alias("unique_buyers"), F.count("*").alias("total_trips"))
        .withColumn(
            "avg_trips_per_buyer", F.col("total_trips") / F.col("unique_buyers")
        )
    )


def price_observations(fact: DataFrame) -> DataFrame:
    """Return shelf price observations: branded fact rows with a positive unit price."""
    return fact.filter(is_branded() & (F.col("unit_price") > 0))


def recent_price_observations(
    fact: DataFrame, as_of: date, window_days: int = PRICE_WINDOW_DAYS
) -> DataFrame:
    """Return the price observations from `window_days` before `as_of` onwards."""
    return price_observations(
        filter_date_range(fact, as_of - timedelta(days=window_days))
    )


def reference_prices(
    observations: DataFrame, min_observations: int = MIN_OBSERVATIONS
) -> DataFrame:
    """Compute exact price statistics by price group, per item and per kilo, litre or piece."""
    prices = observations.unpivot(
        PRICE_GROUP_KEY, ["unit_price", "price_per_unit_measure"], "basis", "price"
    )
    statistics = compute_price_statistics(prices, [*PRICE_GROUP_KEY, "basis"], "price")

    def get_item_stat(statistic: str) -> Column:
        return F.max(F.when(F.col("basis") == "unit_price", F.col(statistic)))

    def get_measure_stat(statistic: str) -> Column:
        return F.max(F.when(F.col("basis") != "unit_price", F.col(statistic)))

    return (
        statistics.groupBy(*PRICE_GROUP_KEY)
        .agg(
            get_item_stat("median").alias("median_unit_price"),
            get_item_stat("mean").alias("avg_unit_price"),
            get_item_stat("stddev").alias("stddev_unit_price"),
            get_item_stat("minimum").alias("min_unit_price"),
            get_item_stat("maximum").alias("max_unit_price"),
            get_item_stat("observation_count").alias("observation_count"),
            get_measure_stat("median").alias("median_price_per_unit_measure"),
            get_measure_stat("mean").alias("avg_price_per_unit_measure"),
        )
        .filter(F.col("observation_count") >= min_observations)
    )
