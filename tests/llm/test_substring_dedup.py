"""Tests for the FM-index and substring deduplication against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents,
    random_words,
    text,
    with_colliding_columns,
)
from tillroll.llm.fm_index import FmIndex
from tillroll.llm.substring_dedup import remove_repeated_substrings

PASSAGES = st.lists(
    st.tuples(st.text("abc", min_size=1, max_size=20), st.booleans()), min_size=1
)


@settings(deadline=None, database=None)
@given(PASSAGES)
def test_matching_statistics_match_brute_force(passages):
    substring_counts = Counter()
    for passage, is_duplicated in passages:
        for start in range(len(passage)):
            for end in range(start + 1, len(passage) + 1):
                substring_counts[passage[start:end]] += 1 + is_duplicated
    corpus = "".join(f"{passage}\0" for passage, _ in passages)
    expected = [
        max(
            (
                size
                for size in range(1, 21)
                if substring_counts[corpus[i : i + size]] > 1
            ),
            default=0,
        )
        for i in range(len(corpus))
    ]
    symbols = np.array(list(map(ord, corpus)))
    duplicate_mask = np.array(
        [is_duplicated for passage, is_duplicated in passages for _ in f"{passage}\0"]
    )
    assert (
        FmIndex(symbols, duplicate_mask).matching_statistics(symbols, 1).tolist()
        == expected
    )


def reference_substring_dedup(texts: list[str], window: int) -> list[list[str]]:
    doc_words = [document.split() for document in texts]
    doc_ngrams = [
        [tuple(words[i:][:window]) for i in range(len(words))] for words in doc_words
    ]
    counts = Counter(
        ngram for ngrams in doc_ngrams for ngram in ngrams if len(ngram) == window
    )
    removed_positions = [
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        for ngrams in doc_ngrams
    ]
    return [
        [w for i, w in enumerate(words) if i not in removed]
        for words, removed in zip(doc_words, removed_positions)
    ]


@pytest.mark.parametrize(
    ("window", "shard_words"), [(12, 500_000), (12, 300), (35, 5_000)]
)
def test_dedup_matches_brute_force_regardless_of_shard_size(spark, window, shard_words):
    rng = random.Random(window)
    word_pool = random_words(0, 120)
    texts = [" ".join(rng.choices("ab", k=150)) for _ in range(6)]
    texts += [
        " ".join(["la", "di"] * 100),
        " ".join(["om"] * (window + 1)),
        "um " * window,
    ]
    for seed in range(1, 90):
        start = rng.randrange(60)
        shared = word_pool[start : start + rng.randint(window - 3, window + 20)]
        filler = random_words(seed, 80)
        texts.append(
            " ".join(
                [
                    *filler[:30],
                    *word_pool[-window // 2 :],
                    *filler[30:],
                    *shared,
                    filler[0],
                ]
            )
        )
    result = remove_repeated_substrings(
        make_documents(spark, texts), window, shard_words
    )
    assert [
        row[1].split() for row in collect_rows(result, "doc_id", "text")
    ] == reference_substring_dedup(texts, window)


def test_edge_case_rows(spark):
    long_text = " ".join(f"w{i}" for i in range(300_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " Too  short "),
        (4, "keep\tthis x y z\nand\n\nx y  z"),
        (5, "X y z"),
        *[(6, text(1, 9))] * 2,
        (7, f"{long_text} x y z"),
        (None, "x y z end"),
    ]
    df = with_colliding_columns(make_documents(spark, rows), "removed", "n_removed")
    result = remove_repeated_substrings(df, window=3)
    assert collect_rows(result, "doc_id", "text", "removed", "n_removed") == [
        (1, None, [], 0),
        (2, "", [], 0),
        (3, " Too  short ", [], 0),
        (4, "keep\tthis and\n\n", [(2, 5), (6, 9)], 6),
        (5, "X y z", [], 0),
        *[(6, "", [(0, 9)], 9)] * 2,
        (7, f"{long_text} ", [(300_000, 300_003)], 3),
        (None, "end", [(0, 3)], 3),
    ]
    assert_columns_preserved(result)
    assert remove_repeated_substrings(df.limit(0)).isEmpty()
    assert collect_rows(
        remove_repeated_substrings(make_documents(spark, [None])), "n_removed"
    ) == [(0,)]
