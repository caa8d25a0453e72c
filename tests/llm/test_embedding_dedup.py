"""Test the random projection forest against a brute-force all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import collect_rows
from tests.llm.corpus import reference_components, with_colliding_columns
from tillroll.functions.vectors import from_matrix, normalize_rows
from tillroll.llm.embedding_dedup import ForestConfig, find_near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<double>, label int"


def rotate_vectors(
    vectors: np.ndarray, cosines: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return random unit vectors with the given cosine similarities to the input unit vectors."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return vectors * cosines[:, None] + orthogonal * np.sqrt(1 - cosines[:, None] ** 2)


def test_links_and_components_match_brute_force_with_large_cluster(spark):
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.standard_normal((200, 24)))
    neighbors = rotate_vectors(base, rng.uniform(0.91, 0.95, 200), rng)
    cluster = rotate_vectors(
        base[:1].repeat(200, axis=0), rng.uniform(0.94, 1, 200), rng
    )
    vectors = np.vstack([base, neighbors, cluster, cluster[:20]])
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    components = reference_components(
        list(range(len(vectors))), np.argwhere(adjacency).tolist()
    )

    rows = [(i, (3 * vectors[i]).tolist(), int(labels[i])) for i in range(len(vectors))]
    forest = ForestConfig(leaf_size=40, block_size=100, miss_rate=1e-6, trees_at_once=7)
    assert collect_rows(
        find_near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), forest)
    ) == [
        (i, adjacency[i].sum(), components[i], components[i] == i)
        for i in range(len(vectors))
    ]


def test_deep_trees_meet_target_recall_at_threshold():
    rng = np.random.default_rng(2)
    count = 1000
    forest = ForestConfig(miss_rate=0.02)
    base = normalize_rows(rng.standard_normal((count, 32)))
    scopes = pa.array([7] * count)
    depths = pa.array([16] * count)

    def assign_leaves(vectors: np.ndarray) -> list[set]:
        return list(
            map(set, forest.leaves(from_matrix(vectors), scopes, depths).to_pylist())
        )

    base_leaves = assign_leaves(base)
    rotated_leaves = assign_leaves(rotate_vectors(base, np.full(count, 0.93), rng))
    assert (
        sum(map(bool, map(set.intersection, base_leaves, rotated_leaves)))
        > 0.96 * count
    )
    assert (
        sum(map(bool, map(set.intersection, base_leaves, rotated_leaves[::-1])))
        < 0.02 * count
    )


@pytest.mark.parametrize("mean_cosine", [0.0, 0.5])
def test_leaf_size_stays_near_target_even_for_anisotropic_vectors(spark, mean_cosine):
    rng = np.random.default_rng(3)
    count = 4000
    forest = ForestConfig(leaf_size=50)
    vectors = rotate_vectors(
        np.eye(1, 256).repeat(count, axis=0), np.full(count, mean_cosine**0.5), rng
    )
    depth = (
        spark.range(1).select(forest.depth(F.lit(count), F.lit(mean_cosine))).first()[0]
    )
    leaves = forest.leaves(
        from_matrix(vectors), pa.array([7] * count), pa.array([depth] * count)
    )
    _, sizes = np.unique(leaves.flatten(), return_counts=True)
    assert 20 < np.average(sizes, weights=sizes) < 100


def test_handles_edge_cases(spark):
    rows = [
        (1, [1.0, 0.0], 0),
        (1, [1.0, 0.0], 0),
        (None, [1e300, 1e298], 0),
        (2, [1.0, 0.0], None),
        (3, [1.0, 0.0], None),
        (4, [1.0, 0.0, 0.0], 0),
        *[(5, vector, 0) for vector in (None, [], [0.0, 0.0], [1.0, None])],
        *[(6, [1.0, value], 0) for value in (math.nan, math.inf, -math.inf)],
    ]
    embeddings_df = with_colliding_columns(
        spark.createDataFrame(rows, SCHEMA), "kept", "vector", "scope"
    )
    assert collect_rows(find_near_duplicate_vectors(embeddings_df)) == [
        *[(1, 2, 1, True)] * 2,
        *[
            (singleton_id, 0, singleton_id, True)
            for singleton_id in (2, 3, 4, 5, 5, 5, 5, 6, 6, 6)
        ],
        (None, 2, 1, False),
    ]
    assert find_near_duplicate_vectors(embeddings_df.limit(0)).isEmpty()


def test_cosine_threshold_is_inclusive(spark):
    embeddings_df = spark.createDataFrame(
        [(1, [1.0, 0.0, 0.0, 0.0], 0), (2, [1.0] * 4, 0)], SCHEMA
    )
    assert collect_rows(
        find_near_duplicate_vectors(embeddings_df, ForestConfig(min_cosine=0.5)),
        "n_links",
    ) == [(1,), (1,)]
