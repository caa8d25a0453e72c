"""Incremental updates to an HNSW index without a full rebuild.

Graphs are immutable, so new vectors go into new shards. A shard that loses a vector is dropped and
its remaining vectors are reindexed with the new ones. Shards less than half full are compacted the
same way, so frequent small updates do not accumulate shards that every query has to search.

Ids can also be soft-deleted. Their nodes stay in the graph for traversal, so nothing is rebuilt.
This makes deletes cheap and lets one index serve filtered searches over any subset of its rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.nearest_neighbours import HnswConfig, build_index
from tillroll.llm.steps import stored
from tillroll.operators.tiles import SHARD_COLUMN

SHARD_KEY = ["size", SHARD_COLUMN]
NODE_KEY = [*SHARD_KEY, "node"]


def _with_matching_ids(index: DataFrame, ids: DataFrame) -> DataFrame:
    """Add `listed`, an array of each node's ids that appear in `ids`, bounded by the shard size."""
    members = index.select(*NODE_KEY, F.explode("vec_ids").alias("vec_id"))
    matched = members.join(
        ids.select(F.col("vec_id").cast("long")).distinct(), "vec_id", "left_semi"
    )
    id_lists = stored(
        matched.groupBy(*NODE_KEY).agg(F.collect_list("vec_id").alias("listed"))
    )
    return index.join(id_lists, NODE_KEY, "left").withColumn(
        "listed", F.coalesce("listed", F.array())
    )


def exclude_ids(index: DataFrame, ids: DataFrame) -> DataFrame:
    """Soft-delete `ids` (`vec_id`) so searches skip them. Their vectors remain in the index.

    Null, unknown and duplicate ids and other columns are ignored. Either input may be empty.
    """
    live_ids = F.array_except("vec_ids", "listed")
    return (
        _with_matching_ids(index, ids)
        .withColumn("vec_ids", live_ids)
        .select(*index.columns)
    )


def restrict_to_ids(index: DataFrame, ids: DataFrame) -> DataFrame:
    """Pre-filter the index to `ids` (`vec_id`), so searches return a full top-k from that subset.

    Null, unknown and duplicate ids and other columns are ignored. Empty `ids` match nothing.
    """
    allowed_ids = F.sort_array("listed")
    return (
        _with_matching_ids(index, ids)
        .withColumn("vec_ids", allowed_ids)
        .select(*index.columns)
    )


def update_index(
    index: DataFrame,
    upserts: DataFrame,
    deletes: DataFrame | None = None,
    settings: HnswConfig | None = None,
    erase: bool = True,
) -> DataFrame:
    """Return the index with `upserts` (`vec_id`, `embedding`) and `deletes` (`vec_id`) applied.

    An upsert replaces the row with the same id; if `build_index` would reject it, the old row is
    still deleted. Deletes take precedence over upserts. Null and unknown ids delete nothing, and
    duplicates and other columns are handled as in `build_index`. Any input may be empty, and
    reapplying an update leaves the same vectors indexed.

    The result reads from the old index, so write it to a different path. Ids are hash-partitioned,
    so hard-deleting more vectors than there are shards rebuilds most shards. With `erase=False`,
    old rows are only soft-deleted; their vectors remain until the shard is less than half full or
    a later update runs with `erase=True`.
    """
    settings = settings or HnswConfig()
    vec_id = F.col("vec_id").cast("long")
    upserts = upserts.select(vec_id, "embedding")
    stale_ids = upserts.select("vec_id")
    if deletes is not None:
        stale_ids = stale_ids.union(deletes.select(vec_id))
        upserts = upserts.join(deletes.select(vec_id), "vec_id", "left_anti")

    index = exclude_ids(index, stale_ids)
    id_count = F.size("vec_ids")
    is_reusable = 2 * F.sum(id_count) >= settings.shard_rows
    if erase:
        is_reusable &= F.min(id_count) > 0
    shards = index.groupBy(*SHARD_KEY).agg(is_reusable.alias("is_sound"))
    reusable = stored(shards.filter("is_sound").select(*SHARD_KEY))

    to_reindex = index.join(reusable, SHARD_KEY, "left_anti").withColumn(
        "vec_id", F.explode("vec_ids")
    )
    rebuilt = build_index(
        to_reindex.select(*upserts.columns).union(upserts), settings, fewest_shards=1
    )
    return _union_shards(index.join(reusable, SHARD_KEY, "left_semi"), rebuilt)


def _union_shards(existing: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Union the shards and renumber them contiguously, as queries are replicated per shard id."""
    nodes = existing.withColumn("is_new", F.lit(False))
    nodes = nodes.unionByName(rebuilt.withColumn("is_new", F.lit(True)))
    shard_id = (
        F.row_number().over(Window.partitionBy("size").orderBy("is_new", SHARD_COLUMN))
        - 1
    )
    id_map = stored(
        nodes.select(*SHARD_KEY, "is_new").distinct().withColumn("number", shard_id)
    )
    renumbered = nodes.join(id_map, [*SHARD_KEY, "is_new"]).withColumn(
        SHARD_COLUMN, F.col("number")
    )
    return renumbered.select(*rebuilt.columns)
