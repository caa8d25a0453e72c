"""Pricing analytics: reference prices, promotions, and brand and store price comparisons."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import CALENDAR_START, HISTORY_MONTHS
from tillroll.functions.dates import (
    month_range_bounds,
    month_index,
    month_label,
    month_start,
    trailing_months,
)
from tillroll.functions.numbers import to_decimal, or_zero, percent, ratio
from tillroll.functions.text import is_non_empty
from tillroll.models.facts import filter_date_range
from tillroll.models.intermediate import (
    MIN_OBSERVATIONS,
    PRICE_GROUP_KEY,
    PRICE_WINDOW_DAYS,
    price_observations,
)
from tillroll.models.measures import (
    count_buyers,
    has_month,
    is_branded,
    sum_spend,
    sum_spend_if,
)
from tillroll.operators.aggregates import (
    compute_exact_percentiles,
    compute_price_statistics,
    with_group_totals,
)
from tillroll.operators.joins import join_null_safe
from tillroll.storage.scratch import checkpoint

# A purchase counts as promoted at or below this percentage of its baseline price.
PROMO_PERCENT = 80
# Fact table columns required for promotion detection.
PROMO_INPUT_COLUMNS = [
    "transaction_id",
    "date_key",
    *PRICE_GROUP_KEY,
    "unit_price",
    "is_discount",
]


def _is_promoted(baseline_col: str, promo_percent: int) -> Column:
    return to_decimal("unit_price") * 100 <= to_decimal(baseline_col) * promo_percent


def _discount_depth_pct(baseline_col: str) -> Column:
    return 100 * (1 - ratio("unit_price", baseline_col))


def promoted_purchases(
    observations: DataFrame, promo_percent: int = PROMO_PERCENT
) -> DataFrame:
    """Return purchases at or below `promo_percent` of their brand/store/category median price."""
    baselines = (
        compute_price_statistics(observations, PRICE_GROUP_KEY, "unit_price")
        .filter(F.col("observation_count") >= MIN_OBSERVATIONS)
        .select(*PRICE_GROUP_KEY, F.col("median").alias("reference_price"))
    )
    return (
        join_null_safe(observations, baselines, PRICE_GROUP_KEY)
        .filter(_is_promoted("reference_price", promo_percent))
        .select(
            "transaction_id",
            "date_key",
            *PRICE_GROUP_KEY,
            "unit_price",
            "reference_price",
            _discount_depth_pct("reference_price").alias("depth_pct"),
            "is_discount",
        )
    )


def approximate_quantiles(observations: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p10, p50 and p90 prices per group, with a relative rank error of 1 / accuracy."""
    quantiles = {"p10_unit_price": 0.1, "p50_unit_price": 0.5, "p90_unit_price": 0.9}
    estimates = F.percentile_approx("unit_price", list(quantiles.values()), accuracy)
    return (
        observations.groupBy(*PRICE_GROUP_KEY)
        .agg(
            F.count("*").alias("observation_count"),
            *[estimates[i].alias(name) for i, name in enumerate(quantiles)],
        )
        .filter(F.col("observation_count") >= MIN_OBSERVATIONS)
    )


def exact_quantiles(observations: DataFrame) -> DataFrame:
    """Compute exact p10, p50 and p90 prices per group, interpolating between adjacent values."""
    percentiles = {f"p{pct}_unit_price": pct for pct in (10, 50, 90)}
    quantiles = compute_exact_percentiles(
        observations, PRICE_GROUP_KEY, "unit_price", percentiles
    )
    return quantiles.filter(F.col("observation_count") >= MIN_OBSERVATIONS)


def rolling_reference_prices(
    fact: DataFrame, as_of: date, history_months: int = HISTORY_MONTHS
) -> DataFrame:
    """Compute the 90-day baseline price per brand, store and category as of each month end."""
    months = trailing_months(as_of, history_months)
    # A date falls in the window of its own month end and of every later month end within 90 days.
    first_month = F.greatest(month_index("date_key"), F.lit(months[0]))
    last_month = F.least(
        month_index(F.date_add("date_key", PRICE_WINDOW_DAYS + 1)) - 1,
        F.lit(months[-1]),
    )
    first_day, last_day = month_range_bounds(months)
    windowed_observations = (
        price_observations(
            filter_date_range(
                fact, first_day - timedelta(days=PRICE_WINDOW_DAYS), last_day
            )
        )
        .filter(first_month <= last_month)
        .withColumn("month", F.explode(F.sequence(first_month, last_month)))
    )
    return (
        compute_price_statistics(
            windowed_observations, ["month", *PRICE_GROUP_KEY], "unit_price"
        )
        .filter(F.col("observation_count") >= MIN_OBSERVATIONS)
        .select(
            F.last_day(month_start("month")).alias("as_of_date"),
            *PRICE_GROUP_KEY,
            F.col("median").alias("median_unit_price"),
            F.col("minimum").alias("min_unit_price"),
            F.col("maximum").alias("max_unit_price"),
            "observation_count",
        )
    )


def promo_intelligence(
    fact: DataFrame,
    as_of: date,
    promo_percent: int = PROMO_PERCENT,
    history_months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Compute each brand's monthly promotional share, discount depth and unit lift.

    Each purchase is compared with its month-end baseline price, if one exists.
    """
    join_keys = ["as_of_date", *PRICE_GROUP_KEY]
    rolling_prices = rolling_reference_prices(fact, as_of, history_months)
    recent_purchases = filter_date_range(
        fact, *month_range_bounds(trailing_months(as_of, history_months))
    )
    observations = price_observations(recent_purchases).withColumn(
        "as_of_date", F.last_day("date_key")
    )
    is_promoted = F.col("is_promoted")
    quantity = F.col("quantity")
    return (
        join_null_safe(observations, rolling_prices, join_keys)
        .withColumn("is_promoted", _is_promoted("median_unit_price", promo_percent))
        .groupBy(
            month_label("as_of_date").alias("year_month"),
            "granular_category",
            "store_name",
            "brand_name",
        )
        .agg(
            F.count("*").alias("judged_lines"),
            F.count_if(is_promoted).alias("promo_lines"),
            count_buyers(is_promoted).alias("promo_buyers"),
            percent(sum_spend_if(is_promoted), or_zero(sum_spend())).alias(
                "promo_spend_pct"
            ),
            F.avg(F.when(is_promoted, _discount_depth_pct("median_unit_price"))).alias(
                "avg_depth_pct"
            ),
            ratio(
                F.avg(F.when(is_promoted, quantity)),
                F.avg(F.when(~is_promoted, quantity)),
            ).alias("unit_lift"),
        )
    )


def price_positioning(purchases: DataFrame) -> DataFrame:
    """Index each brand's median price per kilo, litre or piece (category median = 100)."""
    market_keys = ["year_month", "granular_category", "unit_of_measure"]
    price_col = "price_per_unit_measure"
    price_counts = checkpoint(
        purchases.filter(
            has_month() & (F.col(price_col) > 0) & is_non_empty("unit_of_measure")
        )
        .withColumn("unit_of_measure", F.lower("unit_of_measure"))
        .groupBy(*market_keys, "brand_name", price_col)
        .count()
    )
    category_prices = compute_price_statistics(
        price_counts, market_keys, price_col, weight="count"
    ).select(*market_keys, F.col("median").alias("category_price"))
    return (
        compute_price_statistics(
            price_counts.filter(is_branded()),
            [*market_keys, "brand_name"],
            price_col,
            "count",
        )
        .filter(F.col("observation_count") >= MIN_OBSERVATIONS)
        .join(category_prices, market_keys)
        .select(
            *market_keys,
            "brand_name",
            "observation_count",
            F.col("median").alias("brand_price"),
            "category_price",
            percent("median", "category_price").alias("price_index"),
        )
    )


def cross_store_prices(purchases: DataFrame) -> DataFrame:
    """Index each product's monthly median price across stores (cheapest store = 100)."""
    product_keys = ["year_month", "brand_name", "normalized_name"]
    observations = price_observations(purchases).filter(
        has_month() & is_non_empty("normalized_name") & is_non_empty("store_name")
    )
    store_prices = compute_price_statistics(
        observations, [*product_keys, "store_name"], "unit_price"
    ).select(
        *product_keys,
        "store_name",
        "observation_count",
        F.col("median").alias("median_unit_price"),
    )
    with_product_stats = with_group_totals(
        store_prices,
        product_keys,
        F.count("*").alias("store_count"),
        F.min("median_unit_price").alias("lowest_price"),
    )
    return with_product_stats.filter(F.col("store_count") > 1).select(
        *product_keys,
        "store_name",
        "observation_count",
        "store_count",
        "median_unit_price",
        "lowest_price",
        percent("median_unit_price", "lowest_price").alias("price_index"),
    )


def category_price_index(purchases: DataFrame, as_of: date) -> DataFrame:
    """Compute a chained Jevons price index per parent category, starting at 100.

    An item is one product in one store, priced at its monthly median. Only items priced in two
    consecutive months are compared, so shifts in product or store mix do not affect the index.
    """
    item_keys = ["parent_category", "brand_name", "normalized_name", "store_name"]
    month = F.col("month")
    observations = (
        price_observations(filter_date_range(purchases, CALENDAR_START, as_of))
        .filter(is_non_empty("normalized_name") & is_non_empty("store_name"))
        .withColumn("month", month_index("date_key"))
    )
    # Partitions of both windows have at most one row per month.
    item_window = Window.partitionBy(*item_keys).orderBy(month)
    cumulative_window = Window.partitionBy("parent_category").orderBy(month)
    log_change = F.log(F.col("median") / F.lag("median").over(item_window))
    monthly_changes = (
        compute_price_statistics(observations, [*item_keys, "month"], "unit_price")
        .withColumn(
            "change", F.when(F.lag(month).over(item_window) == month - 1, log_change)
        )
        .groupBy("parent_category", "month")
        .agg(
            F.count("*").alias("item_count"),
            F.count("change").alias("matched_items"),
            F.avg("change").alias("change"),
        )
    )
    return monthly_changes.select(
        "parent_category",
        month_label(month_start(month)).alias("year_month"),
        "item_count",
        "matched_items",
        F.exp("change").alias("month_ratio"),
        (100 * F.exp(or_zero(F.sum("change").over(cumulative_window)))).alias(
            "price_index"
        ),
    )
