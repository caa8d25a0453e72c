"""Market basket analysis of categories that are frequently bought together."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import percent, ratio
from tillroll.functions.text import is_non_empty
from tillroll.operators.itemsets import find_frequent_itemsets
from tillroll.storage.scratch import checkpoint

MIN_SUPPORT_PERCENT = 1
MIN_BASKETS = 10


def frequent_category_sets(
    fact_df: DataFrame,
    min_percent: float = MIN_SUPPORT_PERCENT,
    min_baskets: int = MIN_BASKETS,
) -> DataFrame:
    """Return frequent itemsets of two or more categories, with their support and lift.

    Lift is the ratio of observed support to the support expected for independent categories.
    """
    categorized_df = fact_df.filter(is_non_empty("granular_category"))
    basket_items_df = checkpoint(
        categorized_df.select("receipt_id", "granular_category").distinct()
    )
    basket_count = basket_items_df.select("receipt_id").distinct().count()
    min_support = max(min_baskets, math.ceil(basket_count * min_percent / 100))
    itemsets_df = find_frequent_itemsets(
        basket_items_df, "receipt_id", "granular_category", min_support
    )

    support_fraction = ratio("support", F.lit(basket_count))
    item_support_df = itemsets_df.filter(F.size("items") == 1).select(
        F.col("items")[0].alias("member"), support_fraction.alias("member_fraction")
    )
    return (
        itemsets_df.filter(F.size("items") > 1)
        .withColumn("member", F.explode("items"))
        .join(item_support_df, "member")
        .groupBy("items", "support")
        .agg(F.product("member_fraction").alias("expected_fraction"))
        .select(
            F.array_join("items", "|").alias("categories"),
            F.size("items").alias("set_size"),
            F.col("support").alias("basket_count"),
            percent("support", F.lit(basket_count)).alias("support_pct"),
            ratio(support_fraction, "expected_fraction").alias("lift"),
        )
    )
