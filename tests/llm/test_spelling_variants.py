"""Tests for trie-based spelling variant search against brute force. All words are synthetic."""

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_rows
from tests.llm.corpus import make_documents, with_colliding_columns
from tillroll.llm import frequency_trie, spelling_variants
from tillroll.llm.frequency_trie import LetterGroups, PackedWords, find_one_edit_pairs
from tillroll.llm.spelling_variants import (
    VariantConfig,
    group_spelling_variants,
    latin_words,
)


def single_edits(word: str, alphabet: set[str]) -> set[str]:
    return {
        word[:i] + letter + word[i + n_deleted :]
        for i in range(len(word) + 1)
        for letter in ("", *alphabet)
        for n_deleted in (0, 1)
    } - {word}


def brute_force_variants(counts: dict[str, int]) -> list[tuple]:
    alphabet = set("".join(counts))
    neighbours = {word: single_edits(word, alphabet) & counts.keys() for word in counts}
    parents = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        parents[word] = best if best and counts[best] >= 10 * counts[word] else None

    def find_root(word: str) -> str:
        return find_root(parents[word]) if parents[word] else word

    return [
        (
            word,
            parents[word],
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(parents[word]),
        )
        for word in sorted(counts)
    ]


def make_words_df(spark, counts: dict[str | None, int]):
    words = pa.array(list(Counter(counts).elements()), pa.string())
    return spark.createDataFrame(pa.table({"word": words}))


@settings(deadline=None)
@given(
    st.sets(st.text("abcé😀", min_size=1, max_size=5), max_size=60), st.integers(1, 6)
)
def test_single_trie_finds_each_one_edit_pair_once(vocabulary, n_groups):
    sorted_words = sorted(vocabulary)
    zeros = np.zeros(len(vocabulary), np.int64)
    words = PackedWords(pa.array(sorted_words, pa.string()))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(frequency_trie, "STATES_AT_ONCE", 40)
        patch.setattr(frequency_trie, "PAIRS_AT_ONCE", 50)
        batches = find_one_edit_pairs(
            words, zeros, LetterGroups(n_groups, {}).counts(words), zeros
        )
        pairs = [
            sorted(sorted_words[i] for i in pair)
            for batch in batches
            for pair in batch.T
        ]
    assert sorted(pairs) == [
        [word, other]
        for word in sorted_words
        for other in sorted(single_edits(word, set("abcé😀")) & vocabulary)
        if word < other
    ]


@pytest.mark.parametrize(
    "variants", [VariantConfig(), VariantConfig(letter_groups=7, subtree_rows=300)]
)
def test_groups_match_brute_force_with_many_anagrams(spark, monkeypatch, variants):
    rng, alphabet = random.Random(0), "aeilnrstuéß"
    counts = {
        "s" + "".join(letters): 2 + i % 30
        for i, letters in enumerate(permutations("aeilnr"))
    }
    for i in range(150):
        word = (
            rng.choice(list(counts)) if i % 3 else "".join(rng.choices(alphabet, k=9))
        )
        for count in (200, 20, 20, 2, 2, 3):
            counts[word] = count
            word = rng.choice(sorted(single_edits(word, set(alphabet))))
    expected = brute_force_variants(
        {word: n for word, n in counts.items() if len(word) >= 7}
    )
    assert any(parent and root != parent for _, parent, root, *_ in expected)

    subtree_sizes = []
    original_search = spelling_variants._searched

    def search_spy(visits_df, *args):
        subtree_sizes.extend(
            size for _, size in visits_df.groupBy("subtree").count().collect()
        )
        return original_search(visits_df, *args)

    monkeypatch.setattr(spelling_variants, "_searched", search_spy)
    assert (
        collect_rows(group_spelling_variants(make_words_df(spark, counts), variants))
        == expected
    )
    assert max(subtree_sizes) <= 1.2 * variants.subtree_rows


def test_latin_words_extracts_whole_words_and_lowercases_only_ascii(spark):
    rows = [(1, None), (2, ""), (3, "ab " * 300_000 + "End")]
    df = with_colliding_columns(
        make_documents(spark, rows + [(None, "ÉCOLE, a×b x-Ray œuf")] * 2)
    )
    duplicate_rows = [
        (None, word) for word in ("a×b", "ray", "École") for _ in range(2)
    ]
    assert collect_rows(latin_words(df, min_length=3)) == [(3, "end"), *duplicate_rows]
    assert latin_words(df.limit(0)).isEmpty()


def test_edge_case_rows(spark):
    long_word = "ab" * 20_000
    counts = {
        None: 30,
        "": 30,
        "teapot": 90,
        "teapoty": 1,
        long_word: 20,
        long_word + "c": 2,
    }
    counts |= {
        "teapots": 2,
        "teapoth": 20,
        "teapote": 20,
        "teapoted": 200,
        "teapotted": 2_000,
    }
    df = with_colliding_columns(
        make_words_df(spark, counts), "n", "form", "root", "subtree"
    )
    assert collect_rows(group_spelling_variants(df)) == [
        (long_word, None, long_word, 20, 1, None),
        (long_word + "c", long_word, long_word, 2, 1, 20),
        ("teapote", "teapoted", "teapotted", 20, 3, 200),
        ("teapoted", "teapotted", "teapotted", 200, 2, 2_000),
        ("teapoth", None, "teapoth", 20, 2, None),
        ("teapots", "teapote", "teapotted", 2, 2, 20),
        ("teapotted", None, "teapotted", 2_000, 1, None),
    ]
    assert group_spelling_variants(df.limit(0)).isEmpty()


def test_config_rejects_dominance_that_allows_cycles():
    with pytest.raises(ValueError, match="more common"):
        VariantConfig(dominance=1)
