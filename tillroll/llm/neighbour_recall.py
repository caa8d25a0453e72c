"""Recall measurement and search beam tuning for an HNSW index.

Ground truth is computed by brute force over the same query and shard tiles as the graph search, so
only the index is needed. The cost is O(queries * rows), so use a small sample of queries.
"""

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.vectors import to_matrix
from tillroll.llm.arrays import expand_ranges, lengths_to_offsets
from tillroll.llm.nearest_neighbours import (
    HnswConfig,
    nearest_neighbours,
    search_shards,
)
from tillroll.llm.steps import stored


def _scan_shard(block: pa.Table, shard: pa.Table, count: int) -> pa.Table:
    vectors = to_matrix(shard["embedding"])
    id_lists = shard["vec_ids"].combine_chunks()
    lengths = id_lists.value_lengths().to_numpy()
    # A node's ids are sorted, so only the first `count` can rank, plus one for a self-match.
    nodes, id_idx = expand_ranges(
        lengths_to_offsets(lengths)[:-1], np.minimum(lengths, count + 1)
    )
    ids = id_lists.flatten().to_numpy()[id_idx]
    results = []
    query_vectors = to_matrix(block["embedding"])
    kth = min(count, len(ids) - 1)
    for query_id, query_vector in zip(
        block["vec_id"].to_numpy(), query_vectors, strict=True
    ):
        diffs = vectors - query_vector
        distances = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))[nodes]
        max_distance = np.partition(distances, kth)[kth] if len(ids) else 0
        candidates = np.flatnonzero((distances <= max_distance) & (ids != query_id))
        nearest = candidates[
            np.lexsort([ids[candidates], distances[candidates]])[:count]
        ]
        results.append(
            (np.full(len(nearest), query_id), ids[nearest], distances[nearest])
        )
    columns = [np.concatenate(column) for column in zip(*results, strict=True)]
    return pa.table(columns, ["query_id", "vec_id", "score"])


def exact_nearest_neighbours(
    queries: DataFrame, index: DataFrame, count: int = 10, block_rows: int = 1_000
) -> DataFrame:
    """Find exact neighbours by brute force, handling inputs and ties like `nearest_neighbours`."""
    return search_shards(
        queries, index, partial(_scan_shard, count=count), count, block_rows
    )


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true (query, neighbour) pairs retrieved, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    retrieved = results.select(*join_keys, F.lit(True).alias("is_found")).distinct()
    joined = (
        ground_truth.select(*join_keys).distinct().join(retrieved, join_keys, "left")
    )
    n_hits, n_expected = joined.agg(F.count("is_found"), F.count("*")).first()
    return n_hits / n_expected if n_expected else 1.0


def tune_search_beam(
    settings: HnswConfig,
    queries: DataFrame,
    index: DataFrame,
    goal: float = 0.95,
    count: int = 10,
) -> tuple[HnswConfig, float]:
    """Double the search beam until recall reaches `goal`, and return the settings and their recall.

    Stops early once the beam covers the largest shard, since a wider beam cannot improve recall.
    """
    ground_truth = stored(exact_nearest_neighbours(queries, index, count))
    max_shard_size = (index.agg(F.max("node")).first()[0] or 0) + 1
    while True:
        current_recall = recall(
            nearest_neighbours(queries, index, count, settings), ground_truth
        )
        if current_recall >= goal or settings.search_beam >= max_shard_size:
            return settings, current_recall
        settings = replace(settings, search_beam=2 * max(settings.search_beam, count))
