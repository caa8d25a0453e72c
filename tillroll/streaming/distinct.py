"""Exact distinct counts on a stream, which Spark's streaming aggregations do not support.

State is stored as one small row per group and value instead of one growing set per group. This
spreads a skewed group across all partitions and deduplicates frequent values before any shuffle.
State and aggregates are hash-bucketed, so each batch reads only the buckets it touches.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.storage.keyed_table import KeyedTable
from tillroll.storage.scratch import checkpoint, checkpoint_all
from tillroll.storage.warehouse import Warehouse


def sightings(stream: DataFrame, keys: list[str], *measures: Column) -> DataFrame:
    """Aggregate a stream by `keys`, flagging keys first seen in the current batch as `is_new`.

    `current_timestamp` is constant within a micro-batch and is restored on replay, so a key is new
    if and only if its earliest and latest batch timestamps are equal.
    """
    timestamped = stream.withColumn("_batch_time", F.current_timestamp())
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("is_new")
    return timestamped.groupBy(*keys).agg(is_new, *measures)


@dataclass(frozen=True, eq=False)
class RunningFigures:
    """Per-group aggregates that are updated batch by batch in the table `name`.

    Rows are bucketed by the first of `keys`, within an optional `partition` derived from the keys.
    `distinct` maps each count's name to the string column whose distinct values it counts.
    `measures` maps every other metric to its per-batch aggregate expression and the aggregate
    function that combines two partial results.
    """

    warehouse: Warehouse
    name: str
    keys: list[str]
    partition: Column | None
    distinct: Mapping[str, str]
    measures: Mapping[str, tuple[Column, Callable[[str], Column]]]

    @property
    def table(self) -> KeyedTable:
        """The table of aggregates."""
        return self.warehouse.bucketed(
            self.name, self.keys, self.keys[:1], self.partition
        )

    @property
    def seen(self) -> KeyedTable:
        """The state table of values already counted for each group."""
        state_keys = [*self.keys, "column", "value"]
        bucket_by = [self.keys[0], "value"]
        return self.warehouse.bucketed(
            f"{self.name}_seen", state_keys, bucket_by, self.partition
        )

    def add(self, batch_df: DataFrame, batch_no: int) -> None:
        """Merge a batch into the aggregates. Replaying it after a failure is safe."""
        values = batch_df.unpivot(
            self.keys, list(self.distinct.values()), "column", "value"
        )
        agg_exprs = [expr.alias(name) for name, (expr, _) in self.measures.items()]
        values, batch_aggs = checkpoint_all(
            values.dropna(subset="value").distinct(),
            batch_df.groupBy(*self.keys).agg(*agg_exprs),
        )
        new_values = checkpoint(self.seen.missing(values))

        increments = [
            F.when(F.col("column") == column, 1).alias(name)
            for name, column in self.distinct.items()
        ]
        partial_aggs = batch_aggs
        for df in (
            new_values.select(*self.keys, *increments),
            self.table.lookup(batch_aggs),
        ):
            partial_aggs = partial_aggs.unionByName(df, allowMissingColumns=True)
        updated_aggs = partial_aggs.groupBy(*self.keys).agg(
            *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in self.distinct],
            *[
                combine(name).cast(batch_aggs.schema[name].dataType).alias(name)
                for name, (_, combine) in self.measures.items()
            ],
        )
        # Commit the aggregates first so a value is never marked as seen before it is counted.
        self.table.merge(updated_aggs, batch_no)
        self.seen.merge(new_values, batch_no)
