"""Shared near-duplicate helpers: exact deduplication, bucket tiling and component labelling."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import or_zero
from tillroll.llm.steps import stored

TILE_KEY = ["bucket", "left_block", "right_block"]


def deduplicate_by_digest(df: DataFrame) -> DataFrame:
    """Return one row per `digest`, with its smallest `id`, number of `copies` and a unique `node`.

    Node numbers increase with `id`, nulls last. All other columns must be functionally dependent
    on the digest.
    """
    other_aggs = [
        F.any_value(name).alias(name) for name in df.drop("id", "digest").columns
    ]
    deduplicated = df.groupBy("digest").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), *other_aggs
    )
    ordered = deduplicated.orderBy(F.asc_nulls_last("id"), "digest")
    return stored(ordered.withColumn("node", F.monotonically_increasing_id()))


def with_component_id(items: DataFrame, components: DataFrame) -> DataFrame:
    """Add `component_id`, the component's smallest id, to the output of `deduplicate_by_digest`."""
    ids = items.select(
        F.col("node").alias("component"), F.col("id").alias("component_id")
    )
    component_ids = components.join(ids, "component").drop("component")
    return items.join(component_ids, "node", "left").withColumn(
        "component_id", F.coalesce("component_id", "id")
    )


def assign_tiles(members: DataFrame, load: Column, settled: Column) -> DataFrame:
    """Split each `bucket` into tiles of bounded size, so each pair is compared in just one tile.

    Members are hashed by `node` into blocks whose `load` sums to about 1, and a tile is a pair
    of blocks. Members marked `settled` need no comparison with each other, and oversized buckets
    skip those pairs. Each bucket must contain at least one member that is not settled.
    """
    members = members.withColumns(
        {"_load": load.cast("decimal(20,8)"), "_settled": settled}
    )

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("_load")).otherwise(0))).cast("int")

    # Oversized buckets are usually few. Materialise them so Spark can pick a join strategy by size.
    oversized_buckets = stored(
        members.groupBy("bucket")
        .agg(
            F.sum("_load").alias("_total"),
            count_blocks(~F.col("_settled")).alias("_open"),
            count_blocks(F.col("_settled")).alias("_shut"),
        )
        .filter("_total > 1")
    )
    n_unsettled = F.coalesce("_open", F.lit(1))
    n_settled = or_zero("_shut")
    is_settled = F.col("_settled") & (n_settled > 0)
    node_hash = F.hash("node")
    block = F.when(is_settled, n_unsettled + F.pmod(node_hash, n_settled)).otherwise(
        F.pmod(node_hash, n_unsettled)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_settled, n_unsettled).otherwise(n_unsettled + n_settled) - 1
    )
    return (
        members.join(oversized_buckets, "bucket", "left")
        .withColumn("block", block)
        .withColumn("_partner", F.explode(paired_blocks))
        .withColumn("left_block", F.least("block", "_partner"))
        .withColumn("right_block", F.greatest("block", "_partner"))
        .drop("_load", "_settled", "_total", "_open", "_shut", "_partner")
    )


def split_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks and a mask that selects each pair once."""
    block = tile["block"].to_numpy()
    left_block = tile["left_block"][0].as_py()
    right_block = tile["right_block"][0].as_py()
    left = np.flatnonzero(block == left_block)
    right = np.flatnonzero(block == right_block)
    return left, right, (left[:, None] < right) | (left_block != right_block)


def label_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each of `size` rows with the lowest index connected to it by `left`-`right` edges."""
    root = np.arange(size)
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    return root
