"""Near-duplicate vector detection using a forest of random-projection spill trees.

Each tree node splits its vectors by a random hyperplane; vectors close to the plane spill into
both children. Planes are derived from the node's path, so each task routes its own vectors and no
tree is ever materialised. Vectors that share a leaf are compared exactly. A pair is counted only
in its lowest-numbered shared leaf, so a leaf emits one row per vector rather than per pair. That
leaf is found by re-routing the few linked vectors, which avoids shuffling per-row leaf lists.
"""

import math
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import or_zero
from tillroll.functions.vectors import (
    dot,
    to_matrix,
    normalize_rows,
    invalid_vector_reason,
)
from tillroll.llm import groups
from tillroll.llm.arrays import to_list_array, lengths_to_offsets, splitmix64
from tillroll.llm.steps import make_arrow_udf, stored
from tillroll.operators.components import connected_components
from tillroll.operators.joins import spread

PLANES_PER_LEVEL = 8
LEAVES_PER_PRODUCT = 2048
# Above this mean cosine similarity, extra tree levels cost more than the oversized leaves do.
MAX_MEAN_COSINE = 0.6


@dataclass(frozen=True)
class ForestConfig:
    """Parameters of the spill-tree forest.

    Tree depth targets leaves of about `leaf_size` vectors. The number of trees is chosen so that a
    pair at `min_cosine` is missed with probability `miss_rate`; closer pairs are missed far less
    often. Each split sends a fraction `spill` of its vectors to both children. Oversized leaves
    are compared in blocks of `block_size`. Only `trees_at_once` trees are shuffled together, which
    bounds the disk usage of each step.
    """

    min_cosine: float = 0.93
    leaf_size: int = 256
    spill: float = 0.08
    miss_rate: float = 1e-4
    block_size: int = 1024
    trees_at_once: int = 12
    seed: int = 0

    @cached_property
    def margin(self) -> float:
        """The largest absolute projection at which a unit vector spills into both children."""
        return NormalDist().inv_cdf(0.5 + self.spill / 2)

    @cached_property
    def stay_rate(self) -> float:
        """The probability that a pair at `min_cosine` stays together in one split."""
        # The mean and half-difference of the two projections are independent normal variables.
        normal, steps = NormalDist(), 2000
        mean_std = math.sqrt((1 + self.min_cosine) / 2)
        diff_std = math.sqrt((1 - self.min_cosine) / 2)
        half_diffs = (
            diff_std * normal.inv_cdf(0.5 + (step + 0.5) / steps / 2)
            for step in range(steps)
        )
        return (
            sum(2 * normal.cdf(min(self.margin - x, 0) / mean_std) for x in half_diffs)
            / steps
        )

    def depth(self, n_vectors: Column, mean_cosine: Column) -> Column:
        """Return the tree depth for `n_vectors`; similar vectors split rarely and need more levels."""
        split_prob = F.acos(F.least(mean_cosine, F.lit(MAX_MEAN_COSINE))) / math.pi
        levels = F.log(n_vectors / self.leaf_size) / -F.log1p(
            -split_prob / (1 + self.spill)
        )
        return F.greatest(F.ceil(levels), F.lit(0)).cast("int")

    def trees(self, depth: int) -> int:
        """Return the number of trees of the given depth needed to meet `miss_rate`."""
        tree_miss_rate = max(1 - self.stay_rate**depth, self.miss_rate)
        return math.ceil(math.log(self.miss_rate) / math.log(tree_miss_rate))

    def leaves(
        self,
        vectors: pa.Array,
        scopes: pa.Array,
        depths: pa.Array,
        wave: slice = slice(None),
    ) -> pa.Array:
        """Return each vector's leaf ids in the trees selected by `wave` (all by default).

        Vectors in different scopes never share a leaf.
        """
        shapes = np.column_stack([pc.list_value_length(vectors), depths])
        roots = scopes.to_numpy().view(np.uint64)
        row_indices = [np.zeros(0, np.int64)]
        leaf_ids = [np.zeros(0, np.int64)]
        for shape in np.unique(shapes, axis=0):
            rows = np.flatnonzero((shapes == shape).all(axis=1))
            depth = int(shape[1])
            unit_vectors = _to_unit_vectors(vectors.take(rows))
            for tree in range(self.trees(depth))[wave]:
                positions, nodes = self._descend(unit_vectors, roots[rows], tree, depth)
                row_indices.append(rows[positions])
                leaf_ids.append(nodes.view(np.int64))
        row_indices = np.concatenate(row_indices)
        leaf_ids = np.concatenate(leaf_ids)
        sizes = np.bincount(row_indices, minlength=len(vectors))
        return to_list_array(
            lengths_to_offsets(sizes), leaf_ids[np.argsort(row_indices)]
        )

    def _descend(
        self, unit_vectors: np.ndarray, roots: np.ndarray, tree: int, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(unit_vectors))
        nodes = splitmix64(roots + np.uint64(tree))
        for level in range(depth):
            rng = np.random.default_rng([self.seed, tree, level])
            planes = rng.standard_normal((unit_vectors.shape[1], PLANES_PER_LEVEL))
            projection = (unit_vectors @ planes)[rows, nodes % PLANES_PER_LEVEL]
            go_left = projection <= self.margin
            go_right = projection > -self.margin
            rows = np.concatenate([rows[go_left], rows[go_right]])
            nodes = splitmix64(
                np.concatenate([nodes[go_left] + 1, nodes[go_right] + 2])
            )
        return rows, nodes


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = to_matrix(vectors)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return normalize_rows(np.ldexp(matrix, -exponents))


def _shares_lower_leaf(
    tile: pa.Table, src: np.ndarray, dst: np.ndarray, forest: ForestConfig
) -> np.ndarray:
    """Return whether each pair of rows also shares a leaf with a lower id than the tile's."""
    rows = np.flatnonzero(np.bincount(np.concatenate([src, dst])))
    linked = tile.select(["vector", "scope", "depth"]).take(rows)
    leaf_lists = forest.leaves(*(column.combine_chunks() for column in linked.columns))
    leaf_ids = leaf_lists.flatten().to_numpy()
    row_indices = leaf_lists.value_parent_indices().to_numpy()
    is_lower = leaf_ids < tile["bucket"][0].as_py()
    (unique_leaves, columns), row_indices = (
        np.unique(leaf_ids[is_lower], return_inverse=True),
        row_indices[is_lower],
    )
    shares_leaf = np.zeros((len(rows), len(rows)), bool)
    for start in range(0, len(unique_leaves), LEAVES_PER_PRODUCT):
        in_batch = (columns >= start) & (columns < start + LEAVES_PER_PRODUCT)
        membership = np.zeros(
            (len(rows), min(LEAVES_PER_PRODUCT, len(unique_leaves))), np.float32
        )
        membership[row_indices[in_batch], columns[in_batch] - start] = 1
        shares_leaf |= membership @ membership.T > 0
    return shares_leaf[np.searchsorted(rows, src), np.searchsorted(rows, dst)]


def _compare_tile(tile: pa.Table, forest: ForestConfig) -> pa.Table:
    """Return the link count and local component root of each linked vector in a tile."""
    left, right, pair_mask = groups.split_tile(tile)
    unit_vectors = _to_unit_vectors(tile["vector"])
    cosines = unit_vectors[left] @ unit_vectors[right].T
    left_idx, right_idx = np.nonzero(pair_mask & (cosines >= forest.min_cosine))
    src, dst = left[left_idx], right[right_idx]
    is_lowest_leaf = ~_shares_lower_leaf(tile, src, dst, forest)

    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, src[is_lowest_leaf], copies[dst[is_lowest_leaf]])
    np.add.at(link_counts, dst[is_lowest_leaf], copies[src[is_lowest_leaf]])
    roots = nodes[groups.label_components(len(nodes), src, dst)]
    return pa.table({"node": nodes, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _tree_depths(items: DataFrame, forest: ForestConfig) -> DataFrame:
    """Compute the tree `depth` for each `scope`.

    A scope's mean cosine similarity is the squared norm of its mean unit vector.
    """
    norm = F.sqrt(dot("vector", "vector")).alias("length")
    exploded = items.select("scope", "vector", norm).select("*", F.posexplode("vector"))
    means = exploded.groupBy("scope", "pos").agg(
        F.count("*").alias("vectors"),
        F.avg(F.try_divide("col", "length")).alias("mean"),
    )
    depth = forest.depth(F.max("vectors"), F.sum(F.pow("mean", 2)))
    return means.groupBy("scope").agg(depth.alias("depth"))


def _find_leaf_edges(items: DataFrame, forest: ForestConfig) -> DataFrame:
    # Materialise the depths: sums recomputed after a failure could round to a different depth.
    depths = stored(_tree_depths(items, forest))
    max_depth = depths.agg(F.max("depth")).first()[0] or 0
    vectors = items.join(depths, "scope").select(
        "node", "copies", "vector", "scope", "depth"
    )

    def find_batch_edges(first_tree: int) -> DataFrame:
        tree_batch = slice(first_tree, first_tree + forest.trees_at_once)
        leaves_udf = make_arrow_udf(
            items.sparkSession, partial(forest.leaves, wave=tree_batch), "array<long>"
        )
        routed = stored(
            vectors.withColumn("leaves", leaves_udf("vector", "scope", "depth"))
        )
        members = routed.withColumn("bucket", F.explode("leaves")).drop("leaves")
        tiles = groups.assign_tiles(
            members, load=F.lit(1 / forest.block_size), settled=F.lit(False)
        )
        return stored(
            spread(tiles, *groups.TILE_KEY)
            .groupBy(*groups.TILE_KEY)
            .applyInArrow(
                lambda tile: _compare_tile(tile.sort_by("node"), forest),
                "node long, root long, links long",
            )
        )

    batch_starts = range(0, forest.trees(max_depth), forest.trees_at_once)
    return reduce(DataFrame.union, map(find_batch_edges, batch_starts))


def find_near_duplicate_vectors(
    embeddings: DataFrame, forest: ForestConfig | None = None
) -> DataFrame:
    """Cluster near-duplicate (`vec_id`, `embedding`, `label`) rows by cosine similarity.

    Two rows are linked if they have the same label and dimension and their cosine similarity, in
    double precision, is at least the forest's `min_cosine`. For each row, returns `vec_id`,
    `n_links` (the number of other rows directly linked to it), `component_id` (the smallest id in
    its connected component) and `kept` (whether `component_id` is the row's own id).

    A row has no links if its label is null, or its vector is null, empty or zero, or contains a
    null or non-finite value. Duplicate rows are linked to each other and all are returned. A row
    with a null id is linked as usual, but is kept only if every id in its component is null. Other
    columns are ignored, and empty input gives an empty result.
    """
    vector = F.col("embedding")
    dim = F.size(vector)
    is_valid = (
        F.col("label").isNotNull()
        & (dim > 0)
        & invalid_vector_reason(vector, dim).isNull()
    )
    scope = F.xxhash64("label", dim)
    rows = embeddings.select(
        F.col("vec_id").alias("id"),
        F.when(is_valid, F.array(F.xxhash64(scope, vector), F.xxhash64(vector))).alias(
            "digest"
        ),
        scope.alias("scope"),
        vector.alias("vector"),
    )
    items = groups.deduplicate_by_digest(rows.filter(F.col("digest").isNotNull()))
    edges = _find_leaf_edges(items, forest or ForestConfig())
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    digest_results = (
        groups.with_component_id(items, connected_components(edges, "node", "root"))
        .join(link_counts, "node", "left")
        .select(
            "digest",
            "component_id",
            (F.col("copies") - 1 + or_zero("links")).alias("links"),
        )
    )
    component_id = F.coalesce("component_id", "id")
    return rows.join(digest_results, "digest", "left").select(
        F.col("id").alias("vec_id"),
        or_zero("links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )
