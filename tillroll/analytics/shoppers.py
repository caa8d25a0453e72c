"""Shopper behaviour over time: panel retention, brand loyalty and brand switching."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import CALENDAR_START
from tillroll.functions.dates import month_index, month_label, month_start
from tillroll.functions.numbers import or_zero, percent
from tillroll.models.measures import count_buyers, is_branded, sum_spend
from tillroll.operators.aggregates import with_group_totals
from tillroll.operators.ranking import first_per_group


def _filter_valid_dates(fact: DataFrame, as_of: date) -> DataFrame:
    return fact.filter(F.col("date_key").between(CALENDAR_START, as_of))


def retention(fact: DataFrame, as_of: date) -> DataFrame:
    """Compute monthly retention for each cohort, from its first purchase month through `as_of`."""
    user_activity = (
        _filter_valid_dates(fact, as_of)
        .groupBy("user_key")
        .agg(F.collect_set(month_index("date_key")).alias("active_months"))
        .withColumn("cohort", F.array_min("active_months"))
    )
    is_active = F.array_contains("active_months", F.col("month"))
    return (
        user_activity.withColumn(
            "month", F.explode(F.sequence("cohort", month_index(F.lit(as_of))))
        )
        .groupBy("cohort", "month")
        .agg(
            F.count("*").alias("cohort_size"),
            F.count_if(is_active).alias("active_panelists"),
        )
        .select(
            month_label(month_start("cohort")).alias("cohort_month"),
            (F.col("month") - F.col("cohort")).alias("months_since"),
            "cohort_size",
            "active_panelists",
            percent("active_panelists", "cohort_size").alias("retention_pct"),
        )
    )


def loyalty(fact: DataFrame) -> DataFrame:
    """Compute repeat buyers, sole buyers and share of wallet per category and brand."""
    shopper_keys = ["granular_category", "user_key"]
    buyer_brand_metrics = fact.groupBy(*shopper_keys, "brand_name").agg(
        sum_spend().alias("brand_spend"),
        (F.min("date_key") < F.max("date_key")).alias("came_back"),
    )
    with_category_totals = with_group_totals(
        buyer_brand_metrics,
        shopper_keys,
        F.sum("brand_spend").alias("category_spend"),
        F.count_if(is_branded()).alias("brands_bought"),
    )
    repeat_buyers = F.count_if("came_back")
    return (
        with_category_totals.filter(is_branded())
        .groupBy("granular_category", "brand_name")
        .agg(
            F.count("*").alias("unique_buyers"),
            repeat_buyers.alias("repeat_buyers"),
            percent(repeat_buyers, F.count("*")).alias("repeat_rate_pct"),
            F.count_if(F.col("brands_bought") == 1).alias("sole_buyers"),
            F.sum("brand_spend").cast("double").alias("total_spend"),
            F.sum("category_spend").cast("double").alias("buyer_category_spend"),
            percent(F.sum("brand_spend"), F.sum("category_spend")).alias("loyalty_pct"),
        )
    )


def switching(fact: DataFrame, as_of: date) -> DataFrame:
    """Count transitions between a buyer's top-spend brands on successive category purchase days."""
    shopper_keys = ["user_key", "granular_category"]
    daily_spend = (
        _filter_valid_dates(fact, as_of)
        .filter(is_branded())
        .groupBy(*shopper_keys, "date_key", "brand_name")
        .agg(or_zero(sum_spend()).alias("spend"))
    )
    daily_top_brands = first_per_group(
        daily_spend, [*shopper_keys, "date_key"], [F.desc("spend"), "brand_name"]
    )
    # Window partitions stay small even for heavy buyers: at most one row per category and day.
    next_brand = F.lead("brand_name").over(
        Window.partitionBy(*shopper_keys).orderBy("date_key")
    )
    transitions = (
        daily_top_brands.withColumn("to_brand", next_brand)
        .dropna(subset="to_brand")
        .groupBy(
            "granular_category", F.col("brand_name").alias("from_brand"), "to_brand"
        )
        .agg(F.count("*").alias("move_count"), count_buyers().alias("unique_buyers"))
    )
    total_outgoing = F.sum("move_count").alias("departures")
    return with_group_totals(
        transitions, ["granular_category", "from_brand"], total_outgoing
    ).select(
        *transitions.columns, percent("move_count", "departures").alias("move_pct")
    )
