"""Frequent itemset mining with Spark's parallel FP-growth. Itemsets stay on the executors."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import aggregate_for_skew_join
from tillroll.session import get_parallelism
from tillroll.storage.scratch import checkpoint


def find_frequent_itemsets(
    basket_items: DataFrame, basket_col: str, item_col: str, min_support: int
) -> DataFrame:
    """Return all itemsets with `support` >= `min_support` as sorted `items`, including singletons.

    `basket_items` has one row per basket and item, and is read twice.
    """
    item_counts = aggregate_for_skew_join(
        basket_items, item_col, F.count("*").alias("support")
    )
    # Drop infrequent items first, so even a basket with a third of all rows becomes small.
    baskets = checkpoint(
        basket_items.join(
            item_counts.filter(F.col("support") >= min_support), item_col, "left_semi"
        )
        .groupBy(basket_col)
        .agg(F.collect_set(item_col).alias("items"))
        .select("items")
    )
    num_baskets = baskets.count()
    if not num_baskets:
        return baskets.withColumn("support", F.lit(0).cast("bigint"))
    # FPGrowth rounds the fraction back up to a count; subtract 0.5 to absorb floating-point error.
    support_fraction = (min_support - 0.5) / num_baskets
    fp_growth = FPGrowth(
        minSupport=support_fraction,
        numPartitions=get_parallelism(basket_items.sparkSession),
    )
    itemsets = fp_growth.fit(baskets).freqItemsets
    return checkpoint(
        itemsets.select(F.sort_array("items"), "freq").toDF("items", "support")
    )
