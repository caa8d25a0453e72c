"""Tests for MinHash deduplication against pairwise Jaccard similarity of shingle sets."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import collect_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    reference_components,
    make_documents,
    random_words,
    text,
    with_colliding_columns,
)
from tillroll.llm import minhash_dedup
from tillroll.llm.minhash import MinHash
from tillroll.llm.minhash_dedup import drop_near_duplicates, near_duplicate_groups

ODD = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "Two Words"),
    (5, "two\x0bwords "),
    (6, "É"),
    (7, "é"),
    (8, text(1, 200_000)),
    (8, text(1, 200_000)),
    (9, text(1, 190_000)),
    (10, text(1, 100_000)),
    (None, "two words"),
]


def shingles(document: str, size: int) -> set:
    words = document.encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))}


def test_groups_match_brute_force_for_large_cluster_near_threshold(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "BLOCK_MEMBERS", 16)
    rng = random.Random(0)
    variants = [random_words(0, 100)]
    for seed in range(1, 150):
        variant = list(rng.choice(variants))
        for word in random_words(seed, rng.randint(1, 4)):
            variant[rng.randrange(100)] = word
        variants.append(variant)
    texts = [*map(" ".join, variants), *(text(seed, 40) for seed in range(200, 400))]
    rng.shuffle(texts)
    shingle_sets = [shingles(document, 3) for document in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 85 * len(shingle_sets[a] | shingle_sets[b])
    ]
    component_ids = reference_components(list(range(len(shingle_sets))), edges)
    assert 220 < len(set(component_ids.values())) < 320

    assert collect_rows(
        near_duplicate_groups(make_documents(spark, texts), MinHash(3, 85))
    ) == [
        (i, len(shingle_sets[i]), component_ids[i], component_ids[i] == i)
        for i in range(len(shingle_sets))
    ]


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(words), " ".join(words[:85]), " ".join(words[16:])]
    groups_df = near_duplicate_groups(make_documents(spark, texts), MinHash(1, 85))
    assert collect_rows(groups_df, "doc_id", "component_id") == [(0, 0), (1, 0), (2, 2)]


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_similarity_estimate_corrects_for_hash_collisions(spark, bits):
    minhash = MinHash(shingle_words=1, bits=bits)

    def make_signatures(offset: int) -> np.ndarray:
        texts = [
            " ".join(f"{row}-{offset + i}" for i in range(150)) for row in range(100)
        ]
        return np.array(minhash.sketch(pa.array(texts)).field("signature").to_pylist())

    left = make_signatures(0)
    right = make_signatures(50)
    mismatches = minhash.mismatch_matrix(left, right)
    assert minhash.estimate(mismatches.diagonal()).mean() == pytest.approx(
        0.5, abs=0.02
    )
    assert minhash.estimate(mismatches.diagonal(1)).mean() == pytest.approx(0, abs=0.02)
    pair_df = spark.createDataFrame([(left[0].tolist(), right[0].tolist())], ["a", "b"])
    assert (
        pair_df.select(minhash.mismatches(F.col("a"), F.col("b"))).first()[0]
        == mismatches[0, 0]
    )


def test_edge_case_rows(spark):
    df = with_colliding_columns(make_documents(spark, ODD), "kept", "n_shingles")
    assert collect_rows(near_duplicate_groups(df)) == [
        *[(blank_id, 0, blank_id, True) for blank_id in (1, 2, 3)],
        (4, 1, 4, True),
        (5, 1, 4, False),
        (6, 1, 6, True),
        (7, 1, 7, True),
        *[(8, 199_996, 8, True)] * 2,
        (9, 189_996, 8, False),
        (10, 99_996, 10, True),
        (None, 1, 4, False),
    ]
    assert near_duplicate_groups(df.limit(0)).isEmpty()


def test_keeps_one_row_per_duplicate_group(spark):
    df = with_colliding_columns(make_documents(spark, ODD))
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert collect_rows(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in (1, 2, 3, 4, 6, 7, 8, 10)
    ]
    assert_columns_preserved(deduplicated_df)
