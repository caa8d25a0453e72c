"""Tests for HNSW index upserts and deletes, filtered search and recall against ground truth."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import with_colliding_columns
from tillroll.llm.hnsw import Graph
from tillroll.llm.nearest_neighbours import HnswConfig, build_index, nearest_neighbours
from tillroll.llm.neighbour_recall import (
    recall,
    exact_nearest_neighbours,
    tune_search_beam,
)
from tillroll.llm.neighbour_updates import exclude_ids, restrict_to_ids, update_index
from tillroll.llm.steps import stored
from tillroll.operators.tiles import SHARD_COLUMN

SCHEMA = "vec_id long, embedding array<float>"
SPARSE_HNSW = HnswConfig(links=3, build_beam=8, search_beam=16, shard_rows=500)
QUERY_IDS = range(0, 2_000, 50)


def random_vectors(ids, seed: int) -> dict[int, list[float]]:
    vectors = np.random.default_rng(seed).standard_normal((len(ids), 16), np.float32)
    return dict(zip(ids, vectors.tolist(), strict=True))


def make_embeddings_df(spark, vectors: dict):
    return spark.createDataFrame(list(vectors.items()), SCHEMA).coalesce(1)


def brute_force(vectors: dict, allowed_ids: list[int] | None = None) -> list[tuple]:
    def find_nearest(query_id: int) -> list[tuple]:
        candidate_ids = (i for i in allowed_ids or vectors if i != query_id)
        return sorted(
            (math.dist(vectors[query_id], vectors[i]), i) for i in candidate_ids
        )[:10]

    return [
        (query_id, rank, vec_id, distance)
        for query_id in QUERY_IDS
        for rank, (distance, vec_id) in enumerate(find_nearest(query_id), start=1)
    ]


def make_ids_df(spark, ids):
    return spark.createDataFrame(pa.table({"vec_id": pa.array(ids, pa.int64())}))


def graph_fingerprints(index) -> set[tuple]:
    node_hashes = F.sort_array(
        F.collect_list(F.xxhash64("node", "vec_ids", "neighbours"))
    )
    return {
        tuple(hashes)
        for _, hashes in collect_rows(index.groupBy(SHARD_COLUMN).agg(node_hashes))
    }


@pytest.fixture(scope="module")
def indexed(spark):
    vectors = random_vectors(range(2_000), seed=0)
    vectors |= dict.fromkeys(range(0, 2_000, 7), vectors[0])
    df = stored(make_embeddings_df(spark, vectors))
    return vectors, df.filter("vec_id % 50 = 0"), build_index(df, SPARSE_HNSW)


def test_exact_search_matches_brute_force_with_many_duplicates(indexed):
    vectors, queries, index = indexed
    assert_same_rows(
        exact_nearest_neighbours(queries, index, block_rows=15), brute_force(vectors)
    )


def test_tuning_widens_search_beam_to_reach_target_recall(indexed):
    vectors, queries, index = indexed
    config, achieved_recall = tune_search_beam(SPARSE_HNSW, queries, index, goal=0.9)
    actual_pairs = set(
        collect_rows(
            nearest_neighbours(queries, index, 10, config), "query_id", "vec_id"
        )
    )
    expected_pairs = {
        (query_id, vec_id) for query_id, _, vec_id, _ in brute_force(vectors)
    }
    assert config.search_beam > SPARSE_HNSW.search_beam
    assert (
        achieved_recall
        == len(actual_pairs & expected_pairs) / len(expected_pairs)
        >= 0.9
    )


def test_updates_rebuild_only_affected_and_small_shards(spark, indexed):
    vectors, queries, index = indexed
    inserts = random_vectors(range(2_000, 2_020), seed=1)
    upserts = random_vectors(range(2_019, 2_040), seed=2)
    extended = stored(
        update_index(index, make_embeddings_df(spark, inserts), settings=SPARSE_HNSW)
    )
    assert graph_fingerprints(index) < graph_fingerprints(extended)

    deletes_df = spark.range(7, 8).toDF("vec_id")
    updated = stored(
        update_index(
            extended, make_embeddings_df(spark, upserts), deletes_df, SPARSE_HNSW
        )
    )
    assert (
        len(graph_fingerprints(index) & graph_fingerprints(updated))
        == len(graph_fingerprints(index)) - 1
    )
    assert collect_rows(updated.select(SHARD_COLUMN).distinct()) == [
        (i,) for i in range(len(graph_fingerprints(updated)))
    ]
    assert len(graph_fingerprints(updated)) <= len(graph_fingerprints(extended))

    live_vectors = {
        vec_id: vector
        for vec_id, vector in (vectors | inserts | upserts).items()
        if vec_id != 7
    }
    assert collect_rows(updated.select(F.explode("vec_ids"), "embedding")) == sorted(
        live_vectors.items()
    )
    exhaustive_config = HnswConfig(search_beam=600)
    assert_same_rows(
        nearest_neighbours(queries, updated, 10, exhaustive_config),
        brute_force(live_vectors),
    )


SUBSETS = {
    "scattered": lambda vec_id, vector: vec_id % 3 == 1,
    "one side": lambda vec_id, vector: vector[0] < 0,
    "fewer than wanted": lambda vec_id, vector: vec_id in (1, 7),
}


@pytest.mark.parametrize("subset", SUBSETS)
def test_filtered_search_has_high_recall_and_returns_only_allowed_ids(
    spark, indexed, subset
):
    vectors, queries, index = indexed
    allowed_ids = [
        vec_id for vec_id in vectors if SUBSETS[subset](vec_id, vectors[vec_id])
    ]
    filtered_index = stored(
        restrict_to_ids(
            index, make_ids_df(spark, [*allowed_ids, *allowed_ids[:1], None, -1])
        )
    )
    expected = brute_force(vectors, allowed_ids)
    assert_same_rows(exact_nearest_neighbours(queries, filtered_index), expected)
    neighbours_df = nearest_neighbours(
        queries, filtered_index, 10, HnswConfig(search_beam=96)
    )
    actual_pairs = collect_rows(neighbours_df, "query_id", "vec_id")
    expected_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    assert len(actual_pairs) == len(expected_pairs)
    assert {vec_id for _, vec_id in actual_pairs} <= set(allowed_ids)
    assert len(expected_pairs.intersection(actual_pairs)) >= 0.95 * len(expected_pairs)


def test_soft_deletes_defer_rebuild_until_purged(spark, indexed):
    vectors, queries, index = indexed
    deletes_df = make_ids_df(spark, range(1, 2_000, 5))
    live_ids = [i for i in vectors if i % 5 != 1]
    soft_deleted = stored(
        update_index(index, queries.limit(0), deletes_df, SPARSE_HNSW, erase=False)
    )
    assert collect_rows(
        soft_deleted, SHARD_COLUMN, "node", "neighbours"
    ) == collect_rows(index, SHARD_COLUMN, "node", "neighbours")
    neighbours_df = nearest_neighbours(
        queries, soft_deleted, 10, HnswConfig(search_beam=600)
    )
    assert_same_rows(neighbours_df, brute_force(vectors, live_ids))

    purged = update_index(soft_deleted, queries.limit(0), settings=SPARSE_HNSW)
    embeddings_df = purged.select(F.explode_outer("vec_ids"), "embedding")
    assert collect_rows(embeddings_df) == [
        (vec_id, vectors[vec_id]) for vec_id in live_ids
    ]
    assert nearest_neighbours(
        queries, exclude_ids(soft_deleted, make_ids_df(spark, live_ids))
    ).isEmpty()


def test_query_in_masked_region_finds_nearest_allowed_neighbours():
    vectors = np.random.default_rng(3).standard_normal((3_000, 4))
    distances = np.linalg.norm(vectors - vectors[0], axis=1)
    allowed_mask = distances > np.median(distances)
    _, neighbours = Graph.build(vectors, 8, 24).search(
        vectors[:1], 10, 32, allowed_mask
    )
    assert neighbours[:10].tolist() == np.argsort(distances)[1_500:1_510].tolist()


def test_edge_case_updates_and_empty_inputs(spark):
    index = build_index(
        make_embeddings_df(spark, {i: [float(i), 1.0] for i in range(1, 6)})
    )
    rows = [
        (1, None),
        (2, [math.nan, 1.0]),
        (None, [1.0, 1.0]),
        (3, [9.0, 9.0]),
        (6, [1.0]),
    ]
    rows += [(4, [8.0, 8.0]), *[(4, [5.0, 2.0])] * 2]
    upserts_df = with_colliding_columns(
        spark.createDataFrame(rows, SCHEMA), "size", "rows", SHARD_COLUMN
    )
    deletes_df = spark.createDataFrame([(3,), (3,), (None,), (99,)], "vec_id int")
    updated = stored(update_index(index, stored(upserts_df), stored(deletes_df)))
    embeddings_df = updated.select(F.explode("vec_ids").alias("vec_id"), "embedding")
    assert collect_rows(embeddings_df) == [(4, [5.0, 2.0]), (5, [5.0, 1.0]), (6, [1.0])]
    exact_df = stored(exact_nearest_neighbours(embeddings_df, updated))
    assert collect_rows(exact_df) == [(4, 1, 5, 1.0), (5, 1, 4, 1.0)]
    assert (
        recall(exact_df.limit(0), exact_df),
        recall(exact_df, exact_df.limit(0)),
    ) == (0.0, 1.0)
    assert update_index(index.limit(0), upserts_df.limit(0)).isEmpty()
