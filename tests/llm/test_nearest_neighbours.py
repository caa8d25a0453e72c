"""Tests that HNSW search has high recall against brute force and returns exact distances."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import with_colliding_columns
from tillroll.functions.vectors import from_matrix, to_matrix
from tillroll.llm.hnsw import EMPTY_SLOT, Graph
from tillroll.llm.nearest_neighbours import HnswConfig, build_index, nearest_neighbours
from tillroll.llm.queries import nearest_embeddings
from tillroll.operators.tiles import SHARD_COLUMN

SCHEMA = "vec_id long, embedding array<float>"


def make_embeddings_df(spark, vectors: np.ndarray):
    columns = {"vec_id": np.arange(len(vectors)), "embedding": from_matrix(vectors)}
    return spark.createDataFrame(pa.table(columns))


def recall(neighbours_df, vectors: np.ndarray, query_ids: range) -> float:
    """Return recall@10 against brute force, asserting that ranks and distances are correct."""
    rows, hits = collect_rows(neighbours_df), 0
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 11)
    ]
    for i, query_id in enumerate(query_ids):
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        distances[query_id] = math.inf
        top_k = [(score, vec_id) for _, _, vec_id, score in rows[10 * i : 10 * i + 10]]
        assert top_k == sorted(set(top_k))
        assert all(
            score == pytest.approx(distances[vec_id], rel=1e-12)
            for score, vec_id in top_k
        )
        hits += len(
            {vec_id for _, vec_id in top_k}
            & set(np.argsort(distances, kind="stable")[:10])
        )
    return hits / len(rows)


def test_recall_on_sample_table(spark, data_dir):
    source = data_dir / "sf0.1"
    vectors = to_matrix(
        pq.read_table(source / "embeddings.parquet").sort_by("vec_id")["embedding"]
    )
    neighbours_df = nearest_embeddings(spark, str(source))
    assert recall(neighbours_df, vectors, range(0, len(vectors), 100)) >= 0.99


def test_recall_of_saved_index_with_many_exact_and_near_duplicates(spark, tmp_path):
    normal = np.random.default_rng(0).standard_normal
    vectors = normal((24_000, 32), np.float32)
    vectors[::3] = vectors[0]
    vectors[1::12] = vectors[1] + 0.01 * normal((2_000, 32), np.float32)
    df = make_embeddings_df(spark, vectors)
    config = HnswConfig(search_beam=48, block_rows=100)
    build_index(df, config).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))

    assert collect_rows(index.select(F.explode("vec_ids"))) == [
        (i,) for i in range(len(vectors))
    ]
    assert (
        max(size for _, size in collect_rows(index.groupBy(SHARD_COLUMN).count()))
        < 2_200
    )
    neighbours_df = nearest_neighbours(df.filter("vec_id % 100 = 0"), index, 10, config)
    assert recall(neighbours_df, vectors, range(0, len(vectors), 100)) >= 0.95


def test_graph_layers_shrink_and_search_visits_few_nodes(monkeypatch):
    vectors = np.random.default_rng(1).standard_normal((5_000, 8))
    original_graph = Graph.build(vectors, links=8, beam=32)
    graph = Graph.from_flat(vectors, *original_graph.flat())
    assert [layer.shape for layer in graph.layers] == [
        (5000, 17),
        (625, 8),
        (78, 8),
        (9, 8),
    ]
    for layer, original_layer in zip(graph.layers, original_graph.layers, strict=True):
        assert (layer == original_layer).all() and layer.max() < len(layer)
        assert (layer != EMPTY_SLOT).any(axis=1).all()

    visit_counts, original_keys = [], Graph._keys
    monkeypatch.setattr(
        Graph,
        "_keys",
        lambda *args: visit_counts.append(len(args[2])) or original_keys(*args),
    )
    query_indices, neighbours = graph.search(vectors[-200:], count=1, beam=16)
    assert np.mean(neighbours == query_indices + 4_800) > 0.98
    assert sum(visit_counts) < 0.1 * 200 * len(vectors)


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, start=10),
        (None, [1.0, 1.0]),
        *[(1, [1.0, 0.0])] * 2,
        (1, [9.0, 9.0]),
        (4, [1.0, 2.0]),
        (3, [1.0, -2.0]),
        (2, [1.0, 0.0]),
        (5, [2.0**100, 0.0]),
        (6, [1.0] * 50_000),
        (7, [2.0] * 50_000),
        (8, [1.0]),
    ]
    colliding_columns = [
        "size",
        "rank",
        "score",
        "query_id",
        "neighbours",
        SHARD_COLUMN,
    ]
    df = with_colliding_columns(spark.createDataFrame(rows, SCHEMA), *colliding_columns)
    index = build_index(df)
    assert_same_rows(
        nearest_neighbours(
            df.filter("vec_id IS NULL OR vec_id = 1 OR vec_id > 6"), index
        ),
        [
            (1, 1, 2, 0.0),
            (1, 2, 3, 2.0),
            (1, 3, 4, 2.0),
            (1, 4, 5, 2.0**100),
            (7, 1, 6, 5e4**0.5),
        ],
    )
    assert nearest_neighbours(df.limit(0), index).isEmpty()
    assert nearest_neighbours(df, build_index(df.limit(0))).isEmpty()
