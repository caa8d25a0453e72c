"""Test the generic operators against brute-force results on random data and edge cases."""

import math
import random
import statistics
from collections import Counter
from difflib import SequenceMatcher
from itertools import combinations, pairwise

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_by_key, collect_rows
from tillroll.functions.vectors import normalize_rows
from tillroll.operators import aggregates, bootstrap
from tillroll.operators.components import connected_components
from tillroll.operators.edit_distance import (
    build_similarity_edges,
    find_similar_pairs,
    with_blocking_keys,
)
from tillroll.operators.hashed_vectors import (
    MAX_BANDS,
    Banding,
    find_approximate_nearest_neighbor,
)
from tillroll.operators.itemsets import find_frequent_itemsets
from tillroll.operators.nearest_places import find_nearest_place
from tillroll.operators.nearest_vectors import find_nearest_neighbors
from tillroll.operators.ranking import with_rank
from tillroll.operators.text_overlap import overlap_join


@pytest.fixture
def rng():
    return random.Random(5)


def misspell(rng, text, num_edits, alphabet="abc"):
    for _ in range(num_edits):
        position = rng.choice(
            [0, len(text), rng.randint(0, len(text)), rng.randint(0, len(text))]
        )
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def reference_components(edges):
    component_by_node = {}
    for left, right in edges:
        if left != right and right not in component_by_node.get(left, ()):
            merged = frozenset(
                {
                    left,
                    right,
                    *component_by_node.get(left, ()),
                    *component_by_node.get(right, ()),
                }
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_price_statistics(spark, rng):
    groups = {
        key: [rng.randint(-50, 400) / 100 for _ in range(key + 2)] for key in range(30)
    }
    groups[None] = [0.1] * 3
    data = [(key, price) for key, prices in groups.items() for price in [*prices, None]]
    df = spark.createDataFrame(data, "key int, price double")
    agg_funcs = [len, statistics.median, statistics.mean, statistics.stdev, min, max]
    result_df = aggregates.compute_price_statistics(df, ["key"], "price")
    assert_same_rows(
        result_df,
        [
            (key, *[func(prices) for func in agg_funcs])
            for key, prices in groups.items()
        ],
    )
    assert collect_by_key(result_df, "key", "stddev")[None] == 0


def test_modes_ignore_nulls_and_break_ties_by_lowest_value(spark):
    data = [
        (1, "b", None, 1.0),
        (1, "a", None, None),
        (1, None, None, 3.0),
        (1, None, None, 2.0),
    ]
    data += [(None, "", 2, None), (None, "", 1, None), (None, "a", 2, None)]
    df = spark.createDataFrame(data, "key int, grade string, score int, size double")
    result_df = aggregates.compute_modes_and_means(
        df, ["key"], ["grade", "score"], averaged=["size"]
    )
    assert collect_rows(result_df) == [(1, 4, "a", None, 2.0), (None, 3, "", 2, None)]


def test_rank_across_all_magnitudes(spark, rng):
    values = [
        rng.choice([-1, 1]) * round(10 ** rng.uniform(-2, 7), 1) for _ in range(300)
    ]
    data = [
        (rng.choice(["a", None]), value) for value in [*values, *values[:50], 0.0, None]
    ]

    def compute_rank(key, value):
        group_values = [
            other for group, other in data if group == key and other is not None
        ]
        return (
            None if value is None else 1 + sum(other > value for other in group_values)
        )

    result_df = with_rank(
        spark.createDataFrame(data, "key string, value double"), ["key"], "value"
    )
    assert_same_rows(result_df, [(*row, compute_rank(*row)) for row in data])


def test_rolling_distinct_counts(spark, rng):
    data = [
        (rng.choice("ab"), rng.choice([*"uvwxyz", None]), rng.randint(0, 30))
        for _ in range(60)
    ]
    df = spark.createDataFrame(
        [*data, ("a", "u", None)], "key string, who string, at int"
    )
    result_df = aggregates.compute_rolling_distinct_counts(
        df, ["key"], {"people": "who"}, F.col("at"), range(10, 25), (1, 4)
    )
    window_users = {
        (key, length, end, user_id)
        for key, user_id, period in data
        for length in (1, 4)
        for end in range(10, 25)
        if user_id and end - length < period <= end
    }
    assert_same_rows(
        result_df,
        [(*key, n) for key, n in Counter(row[:3] for row in window_users).items()],
    )


def test_similar_pairs_match_brute_force_for_short_and_long_texts(spark, rng):
    lengths = [1, 4, 5, 8, 9, 10, 11, 29, 30, 31, 32, 33, 34, 35, 60, 300]
    base_texts = [
        "".join(rng.choices(alphabet, k=n))
        for n in lengths
        for alphabet in ("abc", "aab", "a")
    ]
    texts = {
        misspell(rng, base, rng.randint(0, 3)) for base in base_texts for _ in range(14)
    } | {""}
    expected = duckdb.execute(
        """
        SELECT a, b, levenshtein(a, b) AS edits FROM unnest($1) AS l(a), unnest($1) AS r(b)
        WHERE a < b AND edits <= 2 AND 5 * edits <= greatest(length(a), length(b))
        """,
        [sorted(texts)],
    ).fetchall()
    # Two-byte and four-byte characters must each count as a single character.
    multibyte_map = str.maketrans("bc", "é😀")
    df = spark.createDataFrame(
        [(text.translate(multibyte_map),) for text in texts], "text string"
    )
    assert len(expected) > 1000
    expected_multibyte = [
        (a.translate(multibyte_map), b.translate(multibyte_map), edits)
        for a, b, edits in expected
    ]
    assert_same_rows(find_similar_pairs(df, "text"), expected_multibyte)
    assert reference_components(
        collect_rows(build_similarity_edges(df, "text"))
    ) == reference_components(pair[:2] for pair in expected_multibyte)


def test_large_near_duplicate_cluster_is_linked_as_star_graph(spark):
    near_duplicates = [(f"whole milk {chr(0x4E00 + i)}",) for i in range(3000)]
    edges = collect_rows(
        build_similarity_edges(
            spark.createDataFrame(near_duplicates, "text string"), "text"
        )
    )
    assert len(edges) <= len(near_duplicates)
    assert {hub for _, hub in edges} == set(near_duplicates[0])


def test_very_long_texts_are_compared_without_truncation(spark, rng):
    text = "".join(rng.choices("abcdefgh ", k=50_000))
    texts = [text, f"x{text}x", f"{text}xyz"]
    pairs_df = find_similar_pairs(
        spark.createDataFrame(zip(texts), "text string"), "text"
    )
    assert collect_rows(pairs_df) == [(text, f"x{text}x", 2)]


def test_shared_boilerplate_does_not_skew_blocking_keys(spark, rng):
    boilerplate = "organic free range farm house selection " * 3
    texts = [
        ("".join([boilerplate, *rng.choices("abcdefgh", k=8), boilerplate]),)
        for _ in range(300)
    ]
    keyed_df = with_blocking_keys(spark.createDataFrame(texts, "text string"), "text")
    assert (
        keyed_df.distinct()
        .groupBy("spelling_key")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 10
    )


@pytest.mark.parametrize("min_ratio", [2 / 3, 0.75])
def test_overlap_join_matches_brute_force(spark, rng, min_ratio):
    alphabet = "abcdé😀| "
    base_texts = [
        "".join(rng.choices(alphabet, k=n))
        for n in [1, 2, 3, 4, 5, 6, 8, 12, 20, 40] * 3
    ]

    def generate_variants():
        misspelled_texts = [
            misspell(rng, base, rng.randint(0, 1 + len(base) // 3), alphabet)
            for base in base_texts * 8
        ]
        return {(rng.choice("xy"), text) for text in misspelled_texts}

    probes = generate_variants()
    entries = generate_variants()
    scored_pairs = [
        (
            block,
            probe,
            entry,
            SequenceMatcher(None, probe, entry, autojunk=False).ratio(),
        )
        for block, probe in probes
        for entry_block, entry in entries
        if block == entry_block and probe and entry
    ]
    result_df = overlap_join(
        spark.createDataFrame([*probes, ("x", None)], "block string, probe string"),
        spark.createDataFrame([*entries, (None, "ab")], "block string, entry string"),
        "block",
        "probe",
        "entry",
        min_ratio,
    )
    assert_same_rows(result_df, [pair for pair in scored_pairs if pair[3] >= min_ratio])


def test_connected_components_handle_long_path_star_and_cycles(spark, rng):
    path_nodes = rng.sample(range(100, 400), 300)
    edges = [
        *pairwise(path_nodes),
        *[(999, leaf) for leaf in range(500, 700)],
        (1, 2),
        (2, 1),
        (7, 7),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    expected = {2: 1} | dict.fromkeys(range(101, 400), 100)
    expected |= dict.fromkeys([*range(501, 700), 999], 500)
    assert collect_by_key(result_df, "node", "component") == expected


def make_embeddings_df(spark, id_column, matrix):
    return spark.createDataFrame(
        list(enumerate(matrix.tolist())), f"{id_column} int, embedding array<double>"
    )


def cosine_similarity_matrix(probes, entries):
    return (probes @ entries.T) / np.outer(
        *[np.linalg.norm(matrix, axis=1) for matrix in (probes, entries)]
    )


@pytest.mark.parametrize("limits", [{}, {"max_broadcast_bytes": 0, "tile_rows": 16}])
def test_broadcast_and_tiled_nearest_neighbors_match_brute_force(spark, limits):
    normal = np.random.default_rng(3).standard_normal
    probes, entries = normal((50, 8)), normal((20, 8))
    entries = np.vstack([entries, entries, 3 * entries])
    scores = cosine_similarity_matrix(probes, entries)
    expected = [
        (probe, int(entry), float(scores[probe, entry]), rank)
        for probe in range(len(probes))
        for rank, entry in enumerate(
            np.argsort(-scores[probe].round(9), kind="stable")[:4], 1
        )
    ]
    input_dfs = make_embeddings_df(spark, "probe", probes), make_embeddings_df(
        spark, "entry", entries
    )
    assert_same_rows(
        find_nearest_neighbors(*input_dfs, "probe", ["entry"], 4, **limits), expected
    )


@pytest.mark.parametrize("common_direction", [0.0, 1.5])
def test_lsh_has_high_recall_for_similar_vectors(spark, common_direction):
    normal = np.random.default_rng(4).standard_normal
    entries = normal((1500, 64)) + common_direction
    noise = 0.42 * math.hypot(1, common_direction) * normal((600, 64))
    probes = np.vstack(
        [entries[:600] + noise, np.tile(entries[0], (200, 1)), normal((20, 64))]
    )
    scores = cosine_similarity_matrix(probes, entries)
    index_df = make_embeddings_df(spark, "entry", normalize_rows(entries))
    matches = find_approximate_nearest_neighbor(
        make_embeddings_df(spark, "probe", probes), index_df, ["entry"]
    ).collect()

    assert sorted(row.probe for row in matches) == list(range(len(probes)))
    for row in matches:
        assert row.entry is None or row.similarity == pytest.approx(
            scores[row.probe, row.entry]
        )
    matchable_rows = [row for row in matches if scores[row.probe].max() >= 0.9]
    assert len(matchable_rows) > 500
    assert (
        statistics.mean(
            row.entry == int(scores[row.probe].argmax()) for row in matchable_rows
        )
        >= 0.99
    )


@pytest.mark.parametrize("entries", [0, 10**3, 10**6, 10**10])
def test_band_count_is_capped_for_tightly_clustered_index_of_any_size(entries):
    assert (
        Banding.for_index(entries, np.array([0.95, 0.0]), 0.9, 0.002).bands <= MAX_BANDS
    )


def haversine_km(start, end):
    (lat1, lon1), (lat2, lon2) = np.radians(start), np.radians(end)
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term))


def test_nearest_place_matches_brute_force_at_short_and_long_distances(spark, rng):
    def sample_points(latitude, longitude, stddev, count):
        return [
            (rng.gauss(latitude, stddev), rng.gauss(longitude, stddev))
            for _ in range(count)
        ]

    points = [
        *sample_points(50, 4, 0.001, 900),
        *sample_points(50, 4, 3, 900),
        (0.0, 179.9),
        (89.9, 10.0),
    ]
    places = [(*point, f"p{i}") for i, point in enumerate(points)]
    places += [(-60.0, 101.0, "tie b"), (-60.0, 99.0, "tie a"), (-60.0, 99.0, "tie c")]
    probes = [*sample_points(50, 4, 0.002, 40), *sample_points(0, 0, 25, 40), points[0]]
    probes += [(0.0, -179.9), (89.9, -170.0), (-60.0, 100.0)]

    def find_nearest_brute_force(probe):
        place = min(
            places,
            key=lambda place: (round(haversine_km(probe, place[:2]), 9), place[2]),
        )
        return (*probe, place[2], haversine_km(probe, place[:2]))

    result_df = find_nearest_place(
        spark.createDataFrame(probes * 2, "latitude double, longitude double"),
        spark.createDataFrame(places, "latitude double, longitude double, name string"),
        "name",
    )
    assert_same_rows(result_df, [find_nearest_brute_force(probe) for probe in probes])


def test_frequent_itemsets_match_brute_force(spark, rng):
    baskets = [sorted(rng.sample("abcdefgé", rng.randint(1, 6))) for _ in range(200)]
    baskets.append(["a", "rare"])
    counts = Counter(
        subset
        for items in baskets
        for n in range(1, 7)
        for subset in combinations(items, n)
    )
    data = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    df = spark.createDataFrame(data, "basket int, item string")
    result_df = find_frequent_itemsets(df, "basket", "item", 12)
    assert_same_rows(
        result_df, [(list(items), n) for items, n in counts.items() if n >= 12]
    )


def test_bootstrap_sums_have_poisson_moments_regardless_of_partitioning(spark):
    def compute_sums(declared_size):
        units_df = spark.range(400).select(
            F.lit("all").alias("key"),
            F.lit(declared_size).alias("size"),
            F.xxhash64("id").alias("seed"),
            F.lit(1.0).alias("value"),
        )
        return bootstrap.compute_replicate_sums(
            units_df, ["key"], "size", "seed", "value", 4001
        ).first()[1]

    baseline_sums = compute_sums(400)
    assert compute_sums(7 * bootstrap.UNITS_PER_SLICE) == baseline_sums
    assert statistics.mean(baseline_sums) == pytest.approx(400, rel=0.005)
    assert statistics.variance(baseline_sums) == pytest.approx(400, rel=0.1)
