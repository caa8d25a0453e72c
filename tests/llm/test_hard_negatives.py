"""Test that threshold joins mine exactly the same triplets as brute-force all-pairs scoring."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import collect_rows
from tests.llm.corpus import with_colliding_columns
from tillroll.llm.hard_negatives import (
    MiningConfig,
    mine_for_pairs,
    mine_hard_negatives,
)
from tillroll.llm.threshold_join import InvertedIndex, top_k_per_window, suffix_norms

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_triplets(rows: list[tuple], anchors: range) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector, _ in rows
    }
    labels = {vec_id: label for vec_id, _, label in rows}
    triplets = []
    for anchor in anchors:
        anchor_vector = vectors[anchor]
        scores = {
            i: math.sumprod(anchor_vector, vectors[i]) for i in vectors if i != anchor
        }
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        negatives = [i for i in ranked if labels[i] != labels[anchor]]
        for positive in [i for i in ranked if labels[i] == labels[anchor]][:5]:
            positive_score = scores[positive]
            in_window = [
                i
                for i in negatives
                if 30 * positive_score <= 100 * scores[i] <= 90 * positive_score
            ]
            for rank, negative in enumerate(in_window[:10], start=1):
                triplets.append(
                    (anchor, positive, rank, negative, positive_score, scores[negative])
                )
    return sorted(triplets)


def synthetic_vectors(shape: str, count: int) -> np.ndarray:
    rng = np.random.default_rng(count)
    vectors = rng.standard_normal((count, 23)) / 5
    if shape == "sparse and uneven":
        vectors *= (rng.random(vectors.shape) < 0.2) * rng.lognormal(0, 1.5, (count, 1))
    if shape == "a third alike":
        vectors = np.round(vectors * 4) / 256
        vectors[::3] = vectors[0]
    return vectors


@pytest.mark.parametrize("shape", ["dense", "sparse and uneven", "a third alike"])
def test_triplets_match_brute_force_across_tiles(spark, shape):
    vectors = synthetic_vectors(shape, 900).tolist()
    rows = [(i, vector, 0 if i % 2 else i % 200) for i, vector in enumerate(vectors)]
    triplets_df = mine_hard_negatives(
        spark.createDataFrame(rows, SCHEMA),
        F.col("vec_id") % 25 == 0,
        MiningConfig(shard_rows=200, block_rows=10),
    )
    expected = brute_force_triplets(rows, range(0, 900, 25))
    assert len(expected) > 800
    assert collect_rows(triplets_df) == expected


@pytest.mark.parametrize("shape", ["dense", "sparse and uneven", "a third alike"])
def test_top_k_matches_brute_force_for_arbitrary_score_windows(shape):
    vectors = np.floor(256 * synthetic_vectors(shape, 3_000)).astype(np.int64)
    queries = vectors[:60]
    rng = np.random.default_rng(1)
    scores = vectors @ queries.T
    eligible = rng.random((3_000, 60)) < 0.8
    highs = (scores.max(axis=0)[:, None] * rng.uniform(-0.3, 1.2, (60, 3))).astype(
        np.int64
    )
    lows = highs - (abs(highs) * rng.uniform(-0.1, 0.8, (60, 3))).astype(np.int64)
    matches = top_k_per_window(
        queries,
        lows,
        highs,
        vectors,
        lambda query_indices: eligible[:, query_indices],
        7,
    )
    expected = []
    for query, window in np.ndindex(60, 3):
        query_scores = scores[:, query]
        in_window = (
            eligible[:, query]
            & (lows[query, window] <= query_scores)
            & (query_scores <= highs[query, window])
        )
        top_k = sorted(np.flatnonzero(in_window), key=lambda row: -query_scores[row])[
            :7
        ]
        expected += [[query, window, row, query_scores[row]] for row in top_k]
    assert sorted(np.hstack(list(matches)).T.tolist()) == sorted(expected)


def test_index_omits_suffixes_and_prunes_most_pairs_without_false_negatives():
    vectors = np.floor(256 * synthetic_vectors("dense", 2_000))
    norms = suffix_norms(vectors)
    unit_queries = vectors[:50] / norms[:50, :1]
    threshold = 0.6 * np.median(norms[:, 0])
    index = InvertedIndex(vectors, norms, threshold)
    assert (
        sum(np.count_nonzero(values) for *_, values in index.postings)
        < 0.7 * vectors.size
    )
    candidates = index.candidates(unit_queries, np.ones((2_000, 50), bool))
    assert candidates[vectors @ unit_queries.T >= threshold].all()
    assert candidates.mean() < 0.1


def test_index_excludes_low_magnitude_dimensions_regardless_of_position(monkeypatch):
    samples = np.random.default_rng(0).standard_normal((3_000, 32))
    vectors = np.floor(samples * np.repeat([4, 256], [24, 8])).astype(np.int64)
    indexed_dim_counts = []
    original_candidates = InvertedIndex.candidates

    def spy_on_candidates(index, *args):
        indexed_dim_counts.append(index.indexed.max())
        return original_candidates(index, *args)

    def allow_all_pairs(query_indices):
        return np.ones((len(vectors), len(query_indices)), bool)

    monkeypatch.setattr(InvertedIndex, "candidates", spy_on_candidates)
    lows = np.zeros((40, 1), np.int64)
    highs = np.full((40, 1), 2**40)
    matches = np.hstack(
        list(top_k_per_window(vectors[:40], lows, highs, vectors, allow_all_pairs, 10))
    )
    top_k = np.argsort(-vectors[:40] @ vectors.T, kind="stable")[:, :10]
    assert (
        matches[2, np.argsort(matches[0], kind="stable")].tolist()
        == top_k.ravel().tolist()
    )
    assert max(indexed_dim_counts) <= 8


def test_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1e30, 0.0],
    ]
    rows = [
        *[(100 + i, vector, i % 2) for i, vector in enumerate(invalid_vectors)],
        (None, [1.0, 0.0], 0),
        (9, [0.5, 0.0], None),
        *[(1, [1.0, 0.0], 0)] * 2,
        (1, [1.0, 0.0], 1),
        (2, [1.0, 1.0], 0),
        (3, [-1.0, 0.0], 0),
        (4, [0.0, 0.0], 0),
        *[(vec_id, [0.5, 0.0], 1) for vec_id in (6, 5)],
        (7, [0.0, 3.0], 1),
        # The dot product with the anchor overflows int64 and wraps into a score window.
        (8, [2.0**48 + 0.5, 0.0], 1),
        *[
            (20 + i, [value] * 50_000, i // 2)
            for i, value in enumerate([1.0, 1.0, 0.5])
        ],
        *[(30 + i, [], i // 2) for i in range(3)],
    ]
    colliding_columns = [
        "size",
        "vector",
        "is_anchor",
        "windows",
        "score",
        "rank",
        "anchor_id",
    ]
    embeddings_df = with_colliding_columns(
        spark.createDataFrame(rows, SCHEMA), *colliding_columns
    )
    is_anchor = F.expr("vec_id IS NULL OR vec_id IN (1, 9, 20, 30) OR vec_id >= 100")
    assert collect_rows(mine_hard_negatives(embeddings_df, is_anchor)) == [
        (1, 2, 1, 5, 65_536, 32_768),
        (1, 2, 2, 6, 65_536, 32_768),
        (1, 4, 1, 7, 0, 0),
        (20, 21, 1, 22, 50_000 * 65_536, 50_000 * 32_768),
        (30, 31, 1, 32, 0, 0),
    ]
    assert mine_hard_negatives(embeddings_df.limit(0), is_anchor).isEmpty()


def test_negatives_for_known_pairs_match_brute_force_with_skewed_anchors(spark):
    vectors = synthetic_vectors("a third alike", 600)
    rows = [(i, vector, i % 4) for i, vector in enumerate(vectors.tolist())]
    pairs = {(i if i % 3 else 1, i * 7 % 600) for i in range(150)}
    scores = (np.floor(256 * vectors) @ np.floor(256 * vectors).T).astype(int)
    expected = []
    for anchor, positive in pairs:
        anchor_scores, positive_score = scores[anchor].tolist(), int(
            scores[anchor, positive]
        )
        negatives = [i for i in range(600) if i % 4 != anchor % 4 and i != positive]
        in_window = sorted(
            (-anchor_scores[i], i)
            for i in negatives
            if 30 * positive_score <= 100 * anchor_scores[i] <= 100 * positive_score
        )
        for rank, (_, negative) in enumerate(in_window[:10], start=1):
            expected.append(
                (
                    anchor,
                    positive,
                    rank,
                    negative,
                    positive_score,
                    anchor_scores[negative],
                )
            )

    rows += [
        (700, None, 0),
        (701, [1.0], 0),
        *[(i, [2.0**40] * 2, i) for i in (702, 703, 704)],
    ]
    edge_case_pairs = [
        (None, 1),
        (1, None),
        (1, 999),
        (700, 1),
        (1, 701),
        (702, 703),
        min(pairs),
    ]
    pairs_df = spark.createDataFrame(
        [*pairs, *edge_case_pairs], "anchor_id int, positive_id int"
    )
    pairs_df = with_colliding_columns(pairs_df, "vec_id", "label", "size", "pair_no")
    embeddings_df = spark.createDataFrame(rows, SCHEMA)
    triplets_df = mine_for_pairs(
        embeddings_df,
        pairs_df,
        MiningConfig(max_percent=100, shard_rows=200, block_rows=40),
    )
    assert len(expected) > 500
    assert collect_rows(triplets_df) == sorted(expected)
    assert mine_for_pairs(embeddings_df.limit(0), pairs_df.limit(0)).isEmpty()
