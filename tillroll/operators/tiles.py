"""Block nested-loop search that cogroups queries and index rows into tiles of bounded size.

Within each group defined by the `scope` columns, index rows are hash-partitioned into shards and
queries into blocks, and each block is paired with each shard once. Shard and block counts scale
with the size of the group, so a skewed group with a third of all rows is split as finely as needed,
while a small one is not replicated at all.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.operators.joins import spread
from tillroll.storage.scratch import as_table

SHARD_COLUMN = "_shard"
MIN_SHARD_ROWS = 500


def with_shard(
    df: DataFrame, scope: list[str], keys: list[str], shard_rows: int, fewest: int = 8
) -> DataFrame:
    """Add `SHARD_COLUMN`, splitting each `scope` group evenly into shards of up to about `shard_rows`.

    For parallelism, a group gets at least `fewest` shards, provided that each has `MIN_SHARD_ROWS`
    rows. `keys` must uniquely identify the rows within a group. Rows with a null in any `scope`
    column are dropped.
    """
    row_count = F.count("*")
    min_shards = F.least(F.ceil(row_count / MIN_SHARD_ROWS), F.lit(fewest))
    num_shards = F.greatest(F.ceil(row_count / shard_rows), min_shards).alias("_shards")
    joined_df = df.join(as_table(df.groupBy(*scope).agg(num_shards)), scope)
    return joined_df.select(
        *df.columns, _hash_partition_id(keys, "_shards").alias(SHARD_COLUMN)
    )


def _hash_partition_id(keys: list[str], num_partitions_col: str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.col(num_partitions_col)).cast("int")


def _explode_partition_ids(num_partitions_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(num_partitions_col).cast("int") - 1))


def search_in_tiles(
    probes: DataFrame,
    sharded: DataFrame,
    scope: list[str],
    probe_key: list[str],
    block_rows: int,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply `search` to each block of `probes` paired with each shard of the same `scope` group.

    `sharded` must have `SHARD_COLUMN`, which is not passed to `search`. Both inputs are read twice.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    empty_result = to_arrow_schema(schema).empty_table()
    shard_counts = sharded.groupBy(*scope).agg(
        (F.max(SHARD_COLUMN) + 1).alias("_shards")
    )
    block_counts = probes.groupBy(*scope).agg(
        F.ceil(F.count("*") / block_rows).alias("_blocks")
    )
    grid_sizes = as_table(shard_counts.join(block_counts, scope))
    tile_keys = [SHARD_COLUMN, "_block"]

    def group_by_tile(df: DataFrame, shard: Column, block: Column):
        # Re-alias the columns to avoid ambiguous references when both sides share a source table.
        columns = [F.col(name).alias(name) for name in df.drop(SHARD_COLUMN).columns]
        tiled_df = df.join(grid_sizes, scope).select(
            *columns, shard.alias(SHARD_COLUMN), block.alias("_block")
        )
        return spread(tiled_df, *scope, *tile_keys).groupBy(*scope, *tile_keys)

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        if len(block) == 0 or len(shard) == 0:
            return empty_result
        return search(block.drop_columns(tile_keys), shard.drop_columns(tile_keys))

    query_groups = group_by_tile(
        probes,
        _explode_partition_ids("_shards"),
        _hash_partition_id(probe_key, "_blocks"),
    )
    index_groups = group_by_tile(
        sharded, F.col(SHARD_COLUMN), _explode_partition_ids("_blocks")
    )
    return query_groups.cogroup(index_groups).applyInArrow(search_tile, schema)
