"""Exact percentiles for groups with too many distinct values to sort in one task.

Each iteration splits a group's remaining values into ranges of about equal size, sums the weight of
each, and keeps only the range containing the target rank. The split points come from a quantile
sketch, whose accuracy affects convergence speed but never the result. Both steps are distributed
aggregations, and only a group's final few values are sorted in a single task.

The target rank (`place`) is zero-based and scaled by 100, so it is always an integer.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import join_null_safe
from tillroll.storage.scratch import as_table

NUM_RANGES = 64
MAX_SORTED_VALUES = 200_000
# Expected number of distinct values sampled from a group right at the sort limit.
CARDINALITY_SAMPLE_SIZE = 500


def find_high_cardinality_groups(
    rows: DataFrame, keys: list[str], value: str, max_sorted: int
) -> DataFrame:
    """Return the groups with over `max_sorted` distinct values, as estimated by hash sampling."""
    stride = max(max_sorted // CARDINALITY_SAMPLE_SIZE, 1)
    grouped_sample = rows.filter(F.pmod(F.hash(value), F.lit(stride)) == 0).groupBy(
        *keys
    )
    sample_counts = grouped_sample.agg(F.count_distinct(value).alias("_drawn"))
    return sample_counts.filter(F.col("_drawn") * stride > max_sorted).drop("_drawn")


def weighted_median(value: str, cumulative_weight: Column, size: Column) -> Column:
    """Build a median aggregate from the cumulative weight in value order and total weight `size`."""
    lower = F.min(F.when(2 * cumulative_weight >= size, F.col(value)))
    upper = F.min(F.when(2 * cumulative_weight > size, F.col(value)))
    return (lower + upper) / 2


def value_at_rank(value: str, cumulative_weight: Column, place: Column) -> Column:
    """Like `weighted_median`, but for any rank `place`, interpolating between observations."""
    lower = F.min(F.when(100 * cumulative_weight > place, F.col(value)))
    upper = F.min(F.when(100 * (cumulative_weight - 1) >= place, F.col(value)))
    fraction = F.max(place % 100) / 100
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def compute_medians(
    histogram: DataFrame,
    keys: list[str],
    value: str,
    weight: str,
    max_sorted: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Compute each group's exact `median` from a stored `histogram` (one row per group and value)."""
    percentiles = compute_percentiles(
        histogram, keys, value, weight, F.lit(50), max_sorted
    )
    return percentiles.withColumnRenamed("percentile", "median")


def compute_percentiles(
    histogram: DataFrame,
    keys: list[str],
    value: str,
    weight: str,
    percent: Column,
    max_sorted: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Compute each group's exact `percentile` for an integer `percent` that may depend on its keys."""
    target_rank = (F.sum(weight) - 1) * percent
    groups = histogram.groupBy(*keys).agg(
        target_rank.alias("_place"),
        F.lit(0).alias("_below"),
        F.count("*").alias("_left"),
    )
    groups, remaining = as_table(groups), histogram
    while not groups.filter(F.col("_left") > max(max_sorted, NUM_RANGES)).isEmpty():
        groups = as_table(_narrowed(remaining, groups, keys, value, weight))
        in_range_df = join_null_safe(remaining, groups, keys).filter(
            F.col(value).between(F.col("_low"), F.col("_high"))
        )
        remaining = as_table(in_range_df.select(*histogram.columns))

    cumulative_weight = F.sum(weight).over(Window.partitionBy(*keys).orderBy(value))
    ranked_df = join_null_safe(remaining, groups, keys).withColumn(
        "_reached", cumulative_weight
    )
    percentile = value_at_rank(
        value, F.col("_below") + F.col("_reached"), F.col("_place")
    )
    return ranked_df.groupBy(*keys).agg(percentile.alias("percentile"))


def _narrowed(
    remaining: DataFrame, groups: DataFrame, keys: list[str], value: str, weight: str
) -> DataFrame:
    """Return bounds around each group's target rank, with the weight below and value count within."""
    quantiles = [i / NUM_RANGES for i in range(1, NUM_RANGES)]
    split_points = F.percentile_approx(
        value, quantiles, accuracy=16 * NUM_RANGES
    ).alias("_cuts")
    range_no = F.size(
        F.filter("_cuts", lambda split_point: split_point < F.col(value))
    ).alias("_range")
    bounds = [F.min(value).alias("_low"), F.max(value).alias("_high")]
    ranges = (
        join_null_safe(remaining, remaining.groupBy(*keys).agg(split_points), keys)
        .groupBy(*keys, range_no)
        .agg(F.sum(weight).alias("_weight"), F.count("*").alias("_left"), *bounds)
    )
    cumulative_weight = F.col("_below") + F.sum("_weight").over(
        Window.partitionBy(*keys).orderBy("_range")
    )
    cumulative_df = join_null_safe(
        ranges, groups.select(*keys, "_place", "_below"), keys
    ).withColumns(
        {"_reached": cumulative_weight, "_below": cumulative_weight - F.col("_weight")}
    )
    target_rank = F.col("_place")
    overlaps_target = (100 * F.col("_reached") > target_rank) & (
        100 * (F.col("_below") - 1) < target_rank
    )
    min_exprs = [F.min(name).alias(name) for name in ("_place", "_below", "_low")]
    return (
        cumulative_df.filter(overlaps_target)
        .groupBy(*keys)
        .agg(*min_exprs, F.max("_high").alias("_high"), F.sum("_left").alias("_left"))
    )
