"""Tests that large groups get exact medians and percentiles without a single-task full sort."""

import random
import statistics

import numpy as np
from pyspark.sql import functions as F

from tests.compare import LARGE_DATA_CONF, assert_same_rows, settings
from tillroll.operators import aggregates, selection


def test_price_statistics_match_brute_force_for_large_and_small_groups(spark):
    rng = random.Random(0)
    groups = {
        "odd": [rng.lognormvariate(0, 9) for _ in range(6001)],
        "a gap in the middle": [*range(-320, 0), *range(1000, 1320)],
        "a heavy first price": [*[-1] * 700, *range(700)],
        "a heavy last price": [*range(200), *[500] * 900],
        None: [1 + step * 2**-20 for step in range(500)],
        "small": [1, 2, 4, 8],
    }
    groups = {key: list(map(float, prices)) for key, prices in groups.items()}
    rows = [(key, price) for key, prices in groups.items() for price in [*prices, None]]
    df = spark.createDataFrame(rows, "key string, price double")
    stat_funcs = [len, statistics.median, statistics.mean, statistics.stdev, min, max]
    assert_same_rows(
        aggregates.compute_price_statistics(df, ["key"], "price", max_sorted=64),
        [
            (key, *[func(prices) for func in stat_funcs])
            for key, prices in groups.items()
        ],
    )


def test_two_million_distinct_prices_are_spread_across_partitions(spark, monkeypatch):
    total_rows = 2_000_000
    sort_sizes = []
    partition_shares = []
    prices = spark.range(total_rows).select(
        F.lit("hot").alias("key"), F.sqrt("id").alias("price")
    )
    original_by_sorting = aggregates._by_sorting
    original_narrowed = selection._narrowed

    def sorting_spy(histogram, *args):
        sort_sizes.append(histogram.count())
        return original_by_sorting(histogram, *args)

    def narrowing_spy(candidates, *args):
        partition_counts = candidates.groupBy(F.spark_partition_id()).count().collect()
        partition_shares.extend(
            row_count / total_rows for _, row_count in partition_counts
        )
        groups = original_narrowed(candidates, *args)
        sort_sizes.append(groups.first()["_left"])
        return groups

    monkeypatch.setattr(aggregates, "_by_sorting", sorting_spy)
    monkeypatch.setattr(selection, "_narrowed", narrowing_spy)
    with settings(
        spark,
        {**LARGE_DATA_CONF, "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m"},
    ):
        stats = aggregates.compute_price_statistics(prices, ["key"], "price").first()
    assert (stats.observation_count, stats.median) == (
        total_rows,
        np.median(np.sqrt(np.arange(total_rows))),
    )
    assert max(sort_sizes) < 0.04 * total_rows and max(partition_shares) < 0.3


def test_percentiles_match_brute_force_for_large_and_small_groups(spark):
    rng = random.Random(1)
    groups = {
        "crowded": [rng.lognormvariate(0, 3) for _ in range(3000)],
        "a gap at the lowest tenth": [*range(-64, 0), *range(1000, 1576)],
        None: [*[-1] * 700, *range(700)],
        "small": [1, 2, 4, 8],
        "single": [3],
    }
    rows = [(key, float(price)) for key, prices in groups.items() for price in prices]
    df = spark.createDataFrame([*rows, ("unpriced", None)], "key string, price double")
    percentiles = {
        "least": 0,
        "low": 10,
        "median": 50,
        "also_median": 50,
        "high": 99,
        "most": 100,
    }
    assert_same_rows(
        aggregates.compute_exact_percentiles(
            df, ["key"], "price", percentiles, max_sorted=64
        ),
        [
            (
                key,
                len(prices),
                *map(float, np.percentile(prices, list(percentiles.values()))),
            )
            for key, prices in groups.items()
        ],
    )
