"""Deterministic partitioning for reproducible training runs."""

import math

from pyspark.sql import DataFrame

from tillroll.storage.scratch import checkpoint

ROWS_PER_PARTITION = 100_000


def repartition_deterministically(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition and sort so that partitioning and row order depend only on the unique `keys`.

    A seeded estimator then gets the same input regardless of file layout, cluster or configuration.
    """
    df = checkpoint(df)
    num_partitions = max(2, math.ceil(df.count() / ROWS_PER_PARTITION))
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
