"""Skew-tolerant exact percentiles, modes, group totals and rolling distinct counts.

Spark's built-in `median` and `mode` hold a group's values in one task's memory, and a window
shuffles an entire group to one task. These operators pre-aggregate value counts on the map side.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators import selection
from tillroll.operators.joins import join_null_safe
from tillroll.storage.scratch import as_table, checkpoint


def with_group_totals(df: DataFrame, keys: list[str], *agg_exprs: Column) -> DataFrame:
    """Add group aggregates to each row using a join, which unlike a window can split skewed groups.

    Intended for groups of unbounded cardinality, such as free-text brand spellings.
    """
    df = checkpoint(df)
    return join_null_safe(df, df.groupBy(*keys).agg(*agg_exprs), keys)


def compute_price_statistics(
    rows: DataFrame,
    keys: list[str],
    price: str,
    weight: str | None = None,
    max_sorted: int = selection.MAX_SORTED_VALUES,
) -> DataFrame:
    """Compute `observation_count`, `median`, `mean`, `stddev`, `minimum` and `maximum` per group.

    Null prices are ignored. `weight` names a column with the number of observations each row
    represents. The median comes from a cumulative histogram with one row per distinct price,
    regardless of the number of purchases. Groups with more than about `max_sorted` distinct prices
    use distributed selection instead of sorting, with the same result. An initial scan of the
    input detects these groups.
    """
    non_null_df = rows.filter(F.isnotnull(price))
    frequency = (F.sum(weight) if weight else F.count("*")).alias("_copies")
    histogram = non_null_df.groupBy(*keys, price).agg(frequency)
    if selection.find_high_cardinality_groups(
        non_null_df, keys, price, max_sorted
    ).isEmpty():
        return _by_sorting(histogram, keys, price)
    histogram = as_table(histogram)
    high_cardinality_groups = as_table(
        selection.find_high_cardinality_groups(histogram, keys, price, max_sorted)
    )
    small_groups, large_groups = (
        join_null_safe(histogram, high_cardinality_groups, keys, how)
        for how in ("anti", "semi")
    )
    return _by_sorting(small_groups, keys, price).union(
        _compute_stats_by_selection(large_groups, keys, price, max_sorted)
    )


def _by_sorting(histogram: DataFrame, keys: list[str], price: str) -> DataFrame:
    frequency = F.col("_copies")
    running_window = Window.partitionBy(*keys).orderBy(price)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_df = histogram.withColumns(
        {
            "_reached": F.sum(frequency).over(running_window),
            "_size": F.sum(frequency).over(group_window),
            "_sum": F.sum(frequency * F.col(price)).over(group_window),
        }
    )
    median = selection.weighted_median(price, F.col("_reached"), F.col("_size"))
    return _summarize_histogram(cumulative_df, keys, price, median)


def _compute_stats_by_selection(
    histogram: DataFrame, keys: list[str], price: str, max_sorted: int
) -> DataFrame:
    frequency = F.col("_copies")
    histogram = as_table(histogram)
    totals = histogram.groupBy(*keys).agg(
        F.sum(frequency).alias("_size"), F.sum(frequency * F.col(price)).alias("_sum")
    )
    medians = selection.compute_medians(histogram, keys, price, "_copies", max_sorted)
    group_stats = as_table(join_null_safe(totals, medians, keys))
    return _summarize_histogram(
        join_null_safe(histogram, group_stats, keys), keys, price, F.max("median")
    )


def _summarize_histogram(
    histogram: DataFrame, keys: list[str], price: str, median: Column
) -> DataFrame:
    """Compute statistics from a histogram whose rows include their group's `_size` and `_sum`."""
    value = F.col(price)
    frequency = F.col("_copies")
    group_size = F.col("_size")
    mean = F.when(frequency == group_size, value).otherwise(F.col("_sum") / group_size)
    variance = F.try_divide(
        F.sum(frequency * F.pow(value - mean, 2)), F.sum(frequency) - 1
    )
    return histogram.groupBy(*keys).agg(
        F.sum(frequency).alias("observation_count"),
        median.alias("median"),
        F.max(mean).alias("mean"),
        F.sqrt(variance).alias("stddev"),
        F.min(value).alias("minimum"),
        F.max(value).alias("maximum"),
    )


def compute_exact_percentiles(
    rows: DataFrame,
    keys: list[str],
    value: str,
    percentiles: Mapping[str, int],
    max_sorted: int = selection.MAX_SORTED_VALUES,
) -> DataFrame:
    """Compute `observation_count` and exact percentiles per group.

    `percentiles` maps output column names to integers from 0 to 100. Nulls are ignored, and
    percentiles between two observations are interpolated. The input is scanned once. As in
    `compute_price_statistics`, high-cardinality groups use distributed selection instead of sorting.
    """
    if not all(percent in range(101) for percent in percentiles.values()):
        raise ValueError("a percentile is a whole number from 0 to 100")
    frequency = F.count("*").alias("_copies")
    observation_count = F.sum("_copies").alias("observation_count")
    histogram = as_table(
        rows.filter(F.isnotnull(value)).groupBy(*keys, value).agg(frequency)
    )
    high_cardinality_groups = as_table(
        selection.find_high_cardinality_groups(histogram, keys, value, max_sorted)
    )

    def compute_by_sorting(small_groups: DataFrame) -> DataFrame:
        running_window = Window.partitionBy(*keys).orderBy(value)
        group_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        windows = {"_reached": running_window, "_size": group_window}
        cumulative_df = small_groups.withColumns(
            {name: F.sum("_copies").over(windows[name]) for name in windows}
        )
        percentile_exprs = [
            selection.value_at_rank(
                value, F.col("_reached"), (F.col("_size") - 1) * percent
            ).alias(name)
            for name, percent in percentiles.items()
        ]
        return cumulative_df.groupBy(*keys).agg(observation_count, *percentile_exprs)

    def compute_by_selection(large_groups: DataFrame) -> DataFrame:
        exploded_df = large_groups.withColumn(
            "_percent", F.explode(F.lit(sorted(set(percentiles.values()))))
        )
        percentile_values = selection.compute_percentiles(
            exploded_df,
            [*keys, "_percent"],
            value,
            "_copies",
            F.col("_percent"),
            max_sorted,
        )
        percentile_exprs = [
            F.max(F.when(F.col("_percent") == percent, F.col("percentile"))).alias(name)
            for name, percent in percentiles.items()
        ]
        group_sizes = large_groups.groupBy(*keys).agg(observation_count)
        return join_null_safe(
            group_sizes, percentile_values.groupBy(*keys).agg(*percentile_exprs), keys
        )

    if high_cardinality_groups.isEmpty():
        return compute_by_sorting(histogram)
    small_groups, large_groups = (
        join_null_safe(histogram, high_cardinality_groups, keys, how)
        for how in ("anti", "semi")
    )
    return compute_by_sorting(small_groups).union(
        compute_by_selection(as_table(large_groups))
    )


def compute_modes_and_means(
    rows: DataFrame, keys: list[str], mode_cols: list[str], averaged: Sequence[str] = ()
) -> DataFrame:
    """Compute `row_count`, the modes of `mode_cols` and the means of `averaged` per group.

    The mode is the most frequent non-null value. Ties resolve to the smallest value.
    """
    counts = rows.groupingSets(
        [[*keys, name] for name in mode_cols], *keys, *mode_cols
    ).agg(
        F.count("*").alias("_rows"),
        *[F.sum(name).alias(f"_sum_{name}") for name in averaged],
        *[F.count(name).alias(f"_count_{name}") for name in averaged],
    )

    def mode(name: str) -> Column:
        candidate = F.when(F.col(name).isNotNull(), F.struct(-F.col("_rows"), name))
        return F.min(candidate)[name].alias(name)

    def mean(name: str) -> Column:
        return F.try_divide(F.sum(f"_sum_{name}"), F.sum(f"_count_{name}")).alias(name)

    # Every row is counted once per grouping set.
    row_count = (F.sum("_rows") / len(mode_cols)).cast("bigint").alias("row_count")
    return counts.groupBy(*keys).agg(
        row_count, *map(mode, mode_cols), *map(mean, averaged)
    )


def compute_rolling_distinct_counts(
    rows: DataFrame,
    keys: list[str],
    distinct_cols: Mapping[str, str],
    period: Column,
    window_ends: range,
    window_lengths: Sequence[int],
) -> DataFrame:
    """Compute exact distinct counts per group over rolling windows of consecutive integer periods.

    `distinct_cols` maps each output column to the string column whose distinct values it counts.
    Returns one row per group, `window_length` and `window_end`, omitting empty windows.

    To avoid replicating rows into every window, each value is reduced to the set of periods it
    occurs in. Values with the same set are counted together, and only those counts are exploded.
    """
    period_set_counts = (
        rows.withColumn("_period", period)
        .filter(
            F.col("_period").between(
                window_ends[0] - max(window_lengths) + 1, window_ends[-1]
            )
        )
        .unpivot([*keys, "_period"], list(distinct_cols.values()), "_column", "_value")
        .filter(F.col("_value").isNotNull())
        .groupBy(*keys, "_column", "_value")
        .agg(F.sort_array(F.collect_set("_period")).alias("_periods"))
        .groupBy(*keys, "_column", "_periods")
        .agg(F.count("*").alias("_values"))
    )
    matching_window_ends = F.transform(
        "_periods", lambda p: F.sequence(p, p + F.col("window_length") - 1)
    )
    return (
        period_set_counts.withColumn(
            "window_length", F.explode(F.lit(list(window_lengths)))
        )
        .withColumn(
            "window_end", F.explode(F.array_distinct(F.flatten(matching_window_ends)))
        )
        .filter(F.col("window_end").between(window_ends[0], window_ends[-1]))
        .groupBy(*keys, "window_length", "window_end")
        .agg(
            *[
                F.sum(
                    F.when(F.col("_column") == column, F.col("_values")).otherwise(0)
                ).alias(name)
                for name, column in distinct_cols.items()
            ]
        )
    )
