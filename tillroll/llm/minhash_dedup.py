"""Near-duplicate document detection with b-bit MinHash.

Texts with a matching LSH band share a bucket. Similarity is estimated from bit counts over their
packed signatures, and candidate pairs that pass are verified against their full shingle sets.

The full set of pairs in a bucket is never materialised. Each member is first compared with the
bucket's earliest text (the pivot), which resolves large duplicate clusters in linear time. Members
still in different components are then compared in bounded-size tiles that emit one edge per member.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import or_empty
from tillroll.llm import groups
from tillroll.llm.minhash import SKETCH_TYPE, MinHash
from tillroll.llm.steps import (
    make_arrow_udf,
    prefilter_documents,
    stored,
    temp_column_name,
)
from tillroll.operators.components import connected_components
from tillroll.operators.joins import prevent_broadcast, aggregate_for_skew_join, spread

# Approximate size limits for each block of a tile. Blocks of long texts have fewer members.
BLOCK_MEMBERS = 256
BLOCK_SHINGLES = 400_000


def _digest() -> Column:
    return F.unhex(F.substring(F.sha2(or_empty("text"), 256), 1, 32)).alias("digest")


def _compute_sketches(documents: DataFrame, minhash: MinHash) -> DataFrame:
    sketch = make_arrow_udf(documents.sparkSession, minhash.sketch, SKETCH_TYPE)
    df = documents.select(
        F.col("doc_id").alias("id"), _digest(), sketch("text").alias("sketch")
    )
    return stored(df.select("id", "digest", "sketch.*"))


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, with each bucket's smallest node as `pivot`."""
    members = nodes.select("node", F.posexplode("bands").alias("band", "bucket"))
    buckets = aggregate_for_skew_join(
        members, "bucket", F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    return stored(
        prevent_broadcast(members).join(
            buckets.filter("size > 1").drop("size"), "bucket"
        )
    )


def _keys(name: str) -> list[Column]:
    """Return a sketch's join keys: an (`id`, `digest`) struct aliased as `name`, and `id_hash`."""
    return [F.struct("id", "digest").alias(name), F.xxhash64("id").alias("id_hash")]


def _row_key() -> Column:
    return F.struct(F.col("doc_id").alias("id"), _digest())


def _get_node_texts(nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """Look up the document `text` for each `node`."""
    node_keys = stored(nodes.select(*_keys("key"), "node"))
    texts = prefilter_documents(documents, node_keys)[0].select(
        _row_key().alias("key"), "text"
    )
    return stored(
        texts.join(node_keys, "key").dropDuplicates(["key"]).select("node", "text")
    )


def _pivot_links(
    members: DataFrame, nodes: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return verified edges between each `node` and the `pivot` of any of its buckets."""

    def join_both_sides(pairs: DataFrame, lookup: DataFrame, column: str) -> DataFrame:
        pivot_values = lookup.select(
            F.col("node").alias("pivot"), F.col(column).alias("of_pivot")
        )
        return pairs.join(lookup.select("node", column), "node").join(
            pivot_values, "pivot"
        )

    pairs = members.filter("node != pivot").select("node", "pivot").distinct()
    estimate = minhash.estimate(
        minhash.mismatches(F.col("signature"), F.col("of_pivot"))
    )
    candidates = join_both_sides(pairs, nodes, "signature").filter(
        estimate >= minhash.min_estimate
    )
    verify_udf = make_arrow_udf(members.sparkSession, minhash.confirm, "boolean")
    text_pairs = join_both_sides(candidates.select("node", "pivot"), texts, "text")
    return text_pairs.filter(verify_udf("text", "of_pivot")).select("node", "pivot")


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the non-pivot members of buckets that span multiple components.

    Members of each bucket's largest component are flagged as `settled`.
    """
    labelled = (
        members.filter("node != pivot")
        .join(components, "node", "left")
        .select(
            "bucket", "band", "node", F.coalesce("component", "node").alias("component")
        )
    )
    unresolved = aggregate_for_skew_join(
        labelled.groupBy("bucket", "component").count(),
        "bucket",
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        F.count("*").alias("components"),
    ).filter("components > 1")
    in_largest = F.col("component") == F.col("largest")
    return labelled.join(unresolved, "bucket").select(
        *labelled.columns, in_largest.alias("settled")
    )


def _find_candidate_pairs(
    tile: pa.Table, minhash: MinHash
) -> tuple[np.ndarray, np.ndarray]:
    """Return row index pairs from different components whose estimate meets the cutoff.

    Pairs that already share an earlier band are skipped.
    """

    def column_to_matrix(column: str) -> np.ndarray:
        return tile[column].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)

    left, right, mask = groups.split_tile(tile)
    component = tile["component"].to_numpy()
    signatures = column_to_matrix("signature")
    earlier_bands = column_to_matrix("bands")[:, : tile["band"][0].as_py()]
    mask &= component[left, None] != component[right]
    mask &= (earlier_bands[left, None] != earlier_bands[right]).all(axis=2)
    mismatches = minhash.mismatch_matrix(signatures[left], signatures[right])
    left_idx, right_idx = np.nonzero(
        mask & (minhash.estimate(mismatches) >= minhash.min_estimate)
    )
    return left[left_idx], right[right_idx]


def _verify_tile_pairs(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Verify a tile's candidates and return edges with the same connectivity as the matches."""
    left, right = _find_candidate_pairs(tile, minhash)
    shingles, offsets = minhash.shingle_sets(tile["text"])
    unique_shingles, codes = np.unique(shingles, return_inverse=True)
    n_shared = np.zeros((len(tile), len(tile)), np.int64)
    sizes = np.diff(offsets)
    for row in np.flatnonzero(np.bincount(left)):
        has_shingle = np.zeros(len(unique_shingles), bool)
        has_shingle[codes[offsets[row] : offsets[row + 1]]] = True
        n_shared[row] = np.add.reduceat(
            has_shingle[codes], offsets[:-1], dtype=np.int64
        )
    is_match = minhash.is_close(n_shared[left, right], sizes[left] + sizes[right])
    component = tile["component"].to_numpy()
    roots = component[
        groups.label_components(len(tile), left[is_match], right[is_match])
    ]
    return pa.table({"node": component, "component": roots}).filter(component != roots)


def _tile_links(unresolved: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Find edges between components. Text is only sent to tiles for members of candidate pairs."""
    row_weight = F.greatest(
        F.col("n_shingles") / BLOCK_SHINGLES, F.lit(1 / BLOCK_MEMBERS)
    )
    tiles = groups.assign_tiles(unresolved, row_weight, F.col("settled"))
    candidates = (
        spread(tiles, *groups.TILE_KEY)
        .groupBy(*groups.TILE_KEY)
        .applyInArrow(
            lambda tile: tile.take(np.union1d(*_find_candidate_pairs(tile, minhash))),
            tiles.schema,
        )
    )
    return (
        spread(candidates.join(texts, "node"), *groups.TILE_KEY)
        .groupBy(*groups.TILE_KEY)
        .applyInArrow(
            lambda tile: _verify_tile_pairs(tile, minhash), "node long, component long"
        )
    )


def _find_duplicate_components(
    nodes: DataFrame, documents: DataFrame, minhash: MinHash
) -> DataFrame:
    members = _find_candidate_buckets(nodes)
    texts = _get_node_texts(
        nodes.join(members.select("node").distinct(), "node"), documents
    )
    pivot_edges = _pivot_links(members, nodes, texts, minhash)
    components = connected_components(stored(pivot_edges), "node", "pivot")

    sketches = nodes.select("node", "n_shingles", "signature", "bands")
    unresolved = stored(
        _find_unresolved_members(members, components).join(sketches, "node")
    )
    if (
        unresolved.isEmpty()
        or (edges := stored(_tile_links(unresolved, texts, minhash))).isEmpty()
    ):
        return components
    return connected_components(components.unionByName(edges), "node", "component")


def near_duplicate_groups(
    documents: DataFrame, minhash: MinHash | None = None
) -> DataFrame:
    """Group near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    `component_id` is the smallest id in the row's connected component, and `kept` is true when it
    equals the row's id. Null texts and texts without words never match. Texts are compared without
    truncation, and the similarity threshold is inclusive. Duplicate rows are all returned, with
    identical results. A row with a null id is matched normally but kept only if every id in its
    group is null. Other columns are ignored, and empty input gives an empty result.
    """
    minhash = minhash or MinHash()
    sketches = _compute_sketches(documents, minhash)
    nodes = groups.deduplicate_by_digest(sketches.filter("n_shingles > 0"))
    labelled = groups.with_component_id(
        nodes, _find_duplicate_components(nodes, documents, minhash)
    )
    component_id = F.coalesce("component_id", "id")
    return sketches.join(
        labelled.select("digest", "component_id"), "digest", "left"
    ).select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash | None = None
) -> DataFrame:
    """Keep one row per group found by `near_duplicate_groups`, preserving all columns.

    The retained row has the group's smallest id. Rows without words are kept. Rows with the same
    id and text are deduplicated to a single row.
    """
    minhash = minhash or MinHash()
    sketches = _compute_sketches(documents, minhash)
    nodes = groups.deduplicate_by_digest(sketches.filter("n_shingles > 0"))
    roots = nodes.join(
        _find_duplicate_components(nodes, documents, minhash), "node", "left_anti"
    )

    key_col = temp_column_name()
    should_keep = F.col("node").isNotNull() | (F.col("n_shingles") == 0)
    duplicate_keys = stored(
        sketches.groupBy(*_keys(key_col), "n_shingles")
        .count()
        .join(roots.select(*_keys(key_col), "node"), [key_col, "id_hash"], "left")
        .filter(~should_keep | (F.col("count") > 1))
    )
    candidates, unaffected = prefilter_documents(documents, duplicate_keys)
    keys_to_drop = duplicate_keys.filter(~should_keep).select(key_col)
    retained = candidates.withColumn(key_col, _row_key()).join(
        keys_to_drop, key_col, "left_anti"
    )
    return unaffected.union(retained.dropDuplicates([key_col]).drop(key_col))
