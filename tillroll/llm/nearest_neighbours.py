"""Approximate nearest neighbour search by Euclidean distance, with one HNSW graph per shard.

Vectors are hash-partitioned into shards by id, so duplicate vectors do not cause skew. Within a
shard, exact duplicates share one node. The index is a plain table with one row per node. Each block
of queries is searched against every shard, and the per-shard results are merged by exact distance.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.vectors import to_matrix, invalid_vector_reason
from tillroll.llm.arrays import (
    to_list_array,
    top_n_per_group,
    expand_ranges,
    lengths_to_offsets,
)
from tillroll.llm.hnsw import NODE_BITS, Graph
from tillroll.llm.steps import stored
from tillroll.operators.joins import spread
from tillroll.operators.ranking import first_per_group, top_per_group
from tillroll.operators.tiles import SHARD_COLUMN, search_in_tiles, with_shard

QUERY_BATCH_SIZE = 1024


@dataclass(frozen=True)
class HnswConfig:
    """Parameters for building and searching HNSW graphs.

    A node keeps `links` neighbours per layer (M) and twice as many in the base layer. `build_beam`
    and `search_beam` are the candidate list sizes for insertion (efConstruction) and search
    (efSearch); increase `search_beam` for higher recall. A task holds at most about `shard_rows`
    vectors and `block_rows` queries.
    """

    links: int = 16
    build_beam: int = 48
    search_beam: int = 192
    shard_rows: int = 20_000
    block_rows: int = 100_000
    seed: int = 0

    def __post_init__(self):
        if self.links < 2 or 2 * self.shard_rows > 1 << NODE_BITS:
            raise ValueError(
                "a node needs two links or more, and a shard holds 4 million at most"
            )


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    dimension = F.size("embedding")
    valid_df = vectors.filter(F.isnotnull("vec_id") & (dimension > 0))
    valid_df = valid_df.filter(invalid_vector_reason("embedding", dimension).isNull())
    valid_df = valid_df.select(
        F.col("vec_id").cast("long"), "embedding", dimension.alias("size")
    )
    return stored(first_per_group(valid_df, ["vec_id"], ["embedding"]))


def _build_shard(shard: pa.Table, settings: HnswConfig) -> pa.Table:
    shard = shard.sort_by("vec_id")
    vectors, first_indices, inverse_indices = np.unique(
        to_matrix(shard["embedding"]), axis=0, return_index=True, return_inverse=True
    )
    order = np.random.default_rng(settings.seed).permutation(len(vectors))
    lengths, neighbours = Graph.build(
        vectors[order], settings.links, settings.build_beam
    ).flat()
    row_to_node = np.argsort(order)[inverse_indices]
    ids = shard["vec_id"].to_numpy()[np.argsort(row_to_node, kind="stable")]
    return (
        shard.select(["size", SHARD_COLUMN, "embedding"])
        .take(first_indices[order])
        .append_column("node", pa.array(np.arange(len(order), dtype=np.int32)))
        .append_column(
            "vec_ids", to_list_array(lengths_to_offsets(np.bincount(row_to_node)), ids)
        )
        .append_column(
            "neighbours", to_list_array(lengths_to_offsets(lengths), neighbours)
        )
    )


def build_index(
    embeddings: DataFrame, settings: HnswConfig | None = None, fewest_shards: int = 8
) -> DataFrame:
    """Build an HNSW index over (`vec_id`, `embedding`) as a table that can be saved and reused.

    Each output row is a `node` in a shard's graph, with its `embedding`, the `vec_ids` that share
    it and its `neighbours` across all layers as one flat array. Input rows are skipped if the id is
    null, or the vector is null, empty or zero, or contains a null or non-finite value. Rows are
    deduplicated by id, keeping the smallest vector. Other columns are ignored, and empty input
    gives an empty index. The build is deterministic. For parallelism, even a small table is split
    into up to `fewest_shards` shards.
    """
    settings, valid_df = settings or HnswConfig(), _get_valid_vectors(embeddings)
    sharded = with_shard(
        valid_df, ["size"], ["vec_id"], settings.shard_rows, fewest_shards
    )
    vector_type = valid_df.schema["embedding"].dataType.simpleString()
    node_ddl = (
        f"embedding {vector_type}, node int, vec_ids array<long>, neighbours array<int>"
    )
    shards = spread(sharded, "size", SHARD_COLUMN).groupBy("size", SHARD_COLUMN)
    return stored(
        shards.applyInArrow(
            lambda shard: _build_shard(shard, settings),
            f"size int, {SHARD_COLUMN} int, {node_ddl}",
        )
    )


def _search_shard(block: pa.Table, shard: pa.Table, count: int, beam: int) -> pa.Table:
    shard = shard.sort_by("node")
    vectors = to_matrix(shard["embedding"])
    id_lists = shard["vec_ids"].combine_chunks()
    neighbours = shard["neighbours"].combine_chunks()
    graph = Graph.from_flat(
        vectors, neighbours.value_lengths().to_numpy(), neighbours.flatten().to_numpy()
    )
    ids = id_lists.flatten().to_numpy()
    id_counts = id_lists.value_lengths().to_numpy()
    offsets = lengths_to_offsets(id_counts)
    results = []
    for queries in block.combine_chunks().to_batches(QUERY_BATCH_SIZE):
        query_vectors = to_matrix(queries["embedding"])
        # Fetch one extra neighbour, since a query may match itself.
        query_idx, nodes = graph.search(
            query_vectors, count + 1, beam, wanted=id_counts > 0
        )
        distances = np.sqrt(
            np.square(query_vectors[query_idx] - vectors[nodes]).sum(axis=1)
        )
        pair_idx, id_idx = expand_ranges(
            offsets[nodes], np.minimum(id_counts[nodes], count + 1)
        )
        query_ids = queries["vec_id"].to_numpy()[query_idx[pair_idx]]
        mask = ids[id_idx] != query_ids
        query_ids = query_ids[mask]
        vec_ids = ids[id_idx][mask]
        scores = distances[pair_idx][mask]
        pairs = pa.table({"query_id": query_ids, "vec_id": vec_ids, "score": scores})
        results.append(pairs.take(top_n_per_group(query_ids, [scores, vec_ids], count)))
    return pa.concat_tables(results)


def nearest_neighbours(
    queries: DataFrame,
    index: DataFrame,
    count: int = 10,
    settings: HnswConfig | None = None,
) -> DataFrame:
    """Find the `count` approximate nearest neighbours of each query (`vec_id`, `embedding`).

    Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, the double-precision Euclidean
    distance between the original vectors. Ties are broken by the smaller id. A query never matches
    its own id or a vector of a different dimension, and gets all other rows if there are fewer than
    `count`. Queries are validated and deduplicated as in `build_index`, so invalid ones produce no
    rows. Other columns are ignored. The result is empty if either input is empty.
    """
    settings = settings or HnswConfig()
    search_fn = partial(_search_shard, count=count, beam=settings.search_beam)
    return search_shards(queries, index, search_fn, count, settings.block_rows)


def search_shards(
    queries: DataFrame,
    index: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    count: int,
    block_rows: int,
) -> DataFrame:
    """Run `search_fn` on every query block and shard, and keep the `count` nearest per query."""
    candidates = search_in_tiles(
        _get_valid_vectors(queries),
        index,
        scope=["size"],
        probe_key=["vec_id"],
        block_rows=block_rows,
        search=search_fn,
        schema="query_id long, vec_id long, score double",
    )
    nearest = top_per_group(candidates, ["query_id"], ["score", "vec_id"], count)
    return nearest.select("query_id", F.col("rank_no").alias("rank"), "vec_id", "score")
