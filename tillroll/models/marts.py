"""The three data products: category performance, the daily trend and panel health."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import (
    exact_sum,
    percent,
    rounded_percent,
    rounded_ratio,
)
from tillroll.models import facts
from tillroll.models.measures import (
    count_buyers,
    is_branded,
    sum_spend,
    sum_spend_if,
    count_trips,
)
from tillroll.operators import bitmaps
from tillroll.operators.joins import join_null_safe
from tillroll.storage.scratch import as_table

PERFORMANCE_KEY = [
    "year_month",
    "granular_category",
    "parent_category",
    "store_name",
    "brand_name",
]
# The columns of the fact that the performance mart reads.
PERFORMANCE_INPUTS = [
    *PERFORMANCE_KEY,
    "user_key",
    "receipt_id",
    "item_price",
    "quantity",
    "unit_price",
    "price_per_unit_measure",
    "health_score",
    "is_premium",
    "is_discount",
]
# And those that the daily mart reads.
DAILY_INPUTS = [
    "date_key",
    "granular_category",
    "parent_category",
    "store_name",
    "user_key",
    "receipt_id",
    "item_price",
    "quantity",
    "unit_price",
    "health_score",
    "is_premium",
]
# The panel summary's counts of variety, and the column that each one counts.
COVERAGE_COLUMNS = {
    "distinct_stores": "store_name",
    "distinct_retailer_groups": "retailer_group",
    "distinct_granular_categories": "granular_category",
    "distinct_parent_categories": "parent_category",
    "distinct_brands": "brand_name",
}


def is_penetration_out_of_range() -> Column:
    """Whether a row of the performance mart claims more buyers than panelists, or fewer than 0."""
    return ~F.col("penetration_pct").between(0, 100)


def _sum_and_count(name: str) -> list[Column]:
    return [exact_sum(name).alias(f"{name}_sum"), F.count(name).alias(f"{name}_count")]


def _rounded_mean(name: str, places: int) -> Column:
    return rounded_ratio(f"{name}_sum", f"{name}_count", places).alias(f"avg_{name}")


def category_performance(
    purchases: DataFrame,
    panel_sizes: DataFrame,
    stores: DataFrame,
    brand_master: DataFrame,
    dim_category: DataFrame,
) -> DataFrame:
    """Fourteen panel metrics per month, category, store and brand.

    Unbranded purchases get no row but count in the category's spend, so the shares of a
    category need not add up to 100. Purchases outside the calendar form a null month, which has
    neither a panel size nor shares.
    """
    by_cell = purchases.filter(is_branded()).groupBy(*PERFORMANCE_KEY)
    cells = by_cell.agg(
        count_buyers().alias("unique_buyers"),
        sum_spend().alias("spend"),
        sum_spend_if(F.col("is_premium")).alias("premium_spend"),
        sum_spend_if(F.col("is_discount")).alias("discount_spend"),
        F.sum("quantity").alias("total_units"),
        F.count("*").alias("total_transactions"),
        *_sum_and_count("unit_price"),
        *_sum_and_count("price_per_unit_measure"),
        *_sum_and_count("health_score"),
    )
    # Counted apart, on narrow rows: a second distinct count above would triple the wide ones.
    cells = join_null_safe(
        cells, by_cell.agg(count_trips().alias("trips")), PERFORMANCE_KEY
    )
    market = ["year_month", "granular_category"]
    market_spend = purchases.groupBy(*market).agg(sum_spend().alias("market_spend"))

    cells = facts.with_panel_size(cells.join(market_spend, market, "left"), panel_sizes)
    cells = facts.with_category_group(cells, dim_category)
    cells = facts.with_brand(facts.with_store(cells, stores), brand_master)
    return cells.select(
        "year_month",
        "granular_category",
        "parent_category",
        "group_name",
        "store_name",
        *facts.STORE_ATTRIBUTES,
        "brand_name",
        *facts.BRAND_ATTRIBUTES,
        "unique_buyers",
        "panel_size",
        rounded_percent("unique_buyers", "panel_size").alias("penetration_pct"),
        rounded_ratio("trips", "unique_buyers", 2).alias("purchase_frequency"),
        rounded_ratio("spend", "unique_buyers", 2).alias("avg_spend_per_buyer"),
        F.round("spend", 2).cast("double").alias("total_spend"),
        "total_units",
        _rounded_mean("unit_price", 2),
        _rounded_mean("price_per_unit_measure", 2),
        rounded_percent("spend", "market_spend").alias("category_share_pct"),
        rounded_percent("premium_spend", "spend").alias("premium_spend_pct"),
        rounded_percent("discount_spend", "spend").alias("discount_pct"),
        _rounded_mean("health_score", 1),
        "total_transactions",
    )


def daily_category_store(
    fact: DataFrame, dim_time: DataFrame, stores: DataFrame, dim_category: DataFrame
) -> DataFrame:
    """Buyers, spend, units and quality per day, parent category and store, brands pooled.

    Each pair of a parent category and a group gets a number. The lines of a buyer or receipt are
    folded into a bitmap of those numbers before any shuffle, and no line is copied to be counted.
    """
    labels = ["parent_category", "granular_category"]
    heading = ["parent_category", "group_name"]
    categories = as_table(
        facts.with_category_group(fact.select(*labels).distinct(), dim_category)
    )
    slots = bitmaps.assign_dense_ids(categories.select(*heading), "slot")
    # Stored numbers have a known size, so the lines are not shuffled to meet a few of them.
    numbered = as_table(join_null_safe(categories, slots, heading).drop("group_name"))
    lines = fact.join(numbered, labels)

    visit = ["date_key", "store_name"]
    cell = ["date_key", "store_name", "slot"]
    cells = lines.groupBy(*cell).agg(
        sum_spend().cast("double").alias("total_spend"),
        F.sum("quantity").alias("total_units"),
        F.avg("unit_price").alias("avg_unit_price"),
        F.count("*").alias("total_transactions"),
        F.avg("health_score").alias("avg_health_score"),
        percent(sum_spend_if(F.col("is_premium")), sum_spend()).alias(
            "premium_spend_pct"
        ),
    )
    for name, counted in ("unique_buyers", "user_key"), (
        "total_receipts",
        "receipt_id",
    ):
        counts = bitmaps.count_distinct_per_slot(lines, visit, "slot", counted, name)
        cells = join_null_safe(cells, counts, cell)
    cells = cells.join(slots, "slot")
    return facts.with_store(facts.with_calendar(cells, dim_time), stores).select(
        "date_key",
        "year_month",
        "parent_category",
        "group_name",
        "store_name",
        "retailer_group",
        "is_discounter",
        "is_weekend",
        "is_holiday",
        "unique_buyers",
        "total_spend",
        "total_units",
        "avg_unit_price",
        "total_transactions",
        "total_receipts",
        "avg_health_score",
        "premium_spend_pct",
    )


def panel_summary(purchases: DataFrame, stores: DataFrame) -> DataFrame:
    """The panel's health per month: size, volumes, coverage and how well lines are filled in.

    Lines are first reduced to shopping trips and to the assortment, and only those are counted.
    """
    filled = {
        "brand_fill_rate_pct": F.count_if(is_branded()),
        "health_score_fill_rate_pct": F.count("health_score"),
        "price_per_unit_fill_rate_pct": F.count("price_per_unit_measure"),
    }
    sums = {"total_items": F.count("*"), "spend": sum_spend(), **filled}
    volumes = (
        purchases.groupBy("year_month", "user_key", "receipt_id")
        .agg(*[value.alias(name) for name, value in sums.items()])
        .groupBy("year_month")
        .agg(
            count_buyers().alias("active_panelists"),
            count_trips().alias("total_receipts"),
            *[F.sum(name).alias(name) for name in sums],
        )
    )
    coverage = (
        facts.with_store(purchases.select(*PERFORMANCE_KEY).distinct(), stores)
        .groupBy("year_month")
        .agg(
            *[
                F.count_distinct(column).alias(name)
                for name, column in COVERAGE_COLUMNS.items()
            ]
        )
    )
    return join_null_safe(volumes, coverage, ["year_month"]).select(
        "year_month",
        "active_panelists",
        "total_receipts",
        "total_items",
        F.col("spend").cast("double").alias("total_spend"),
        *COVERAGE_COLUMNS,
        rounded_ratio("total_receipts", "active_panelists", 1).alias(
            "avg_receipts_per_panelist"
        ),
        rounded_ratio("total_items", "active_panelists", 1).alias(
            "avg_items_per_panelist"
        ),
        rounded_ratio("spend", "active_panelists", 2).alias("avg_spend_per_panelist"),
        *[
            rounded_percent(name, "total_items", places=1).alias(name)
            for name in filled
        ],
    )
