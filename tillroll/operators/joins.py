"""Join and partitioning helpers."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import get_parallelism


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns using null-safe equality, keeping the left side's keys."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def aggregate_for_skew_join(
    rows: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by `key` for a join back to rows that may be skewed on that key.

    Adaptive query execution (AQE) splits a skewed join only if both sides come straight from a
    shuffle. Returning the key as an aggregate expression forces a shuffle of this side.
    """
    key_expr = F.when(F.count("*") > 0, F.col(key)).alias("_key")
    return (
        rows.groupBy(key)
        .agg(key_expr, *aggregates)
        .drop(key)
        .withColumnRenamed("_key", key)
    )


def prevent_broadcast(exploded_df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, as Spark's size estimate ignores the rows added by `explode`."""
    return exploded_df.hint("merge")


def spread(rows: DataFrame, *keys: str, rows_per_task: int | None = None) -> DataFrame:
    """Hash-partition by `keys` at full parallelism ahead of a step with a high per-row cost.

    AQE sizes partitions by bytes and would otherwise coalesce them into a few tasks.
    Setting `rows_per_task` triggers a count and raises the number of partitions if needed.
    """
    num_partitions = get_parallelism(rows.sparkSession)
    if rows_per_task:
        num_partitions = max(num_partitions, math.ceil(rows.count() / rows_per_task))
    # Spark eliminates a shuffle on the same keys as the previous one. Repeating a key prevents
    # that, and still leaves the rows clustered by `keys` for downstream steps.
    return rows.repartition(num_partitions, *keys, keys[0])


def empty_like(rows: DataFrame) -> DataFrame:
    """Return a batch DataFrame with the same schema that the optimizer knows to be empty."""
    return rows.sparkSession.createDataFrame([], rows.schema).filter(F.lit(False))
