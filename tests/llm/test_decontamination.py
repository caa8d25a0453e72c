"""Test that spaced seeds find exactly the same overlaps as a brute-force sliding-window search."""

import random
import re
from itertools import combinations

import pytest

from tests.compare import collect_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents,
    random_words,
    text,
    with_colliding_columns,
)
from tillroll.llm import decontamination
from tillroll.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    mark_contaminated,
)

BOTH_JOIN_STRATEGIES = pytest.mark.parametrize(
    "seeds",
    [SpacedSeeds(), SpacedSeeds(broadcast_words=0)],
    ids=["broadcast", "shuffled"],
)


def reference_overlaps(words: list[str], item: list[str]) -> list[tuple[int, int, int]]:
    starts_by_shift = {}
    for pos in range(len(words) - 12):
        for item_pos in range(len(item) - 12):
            if (
                sum(
                    map(
                        str.__ne__,
                        words[pos : pos + 13],
                        item[item_pos : item_pos + 13],
                    )
                )
                <= 2
            ):
                starts_by_shift.setdefault(pos - item_pos, []).append(pos)
    return [
        (starts[0], starts[-1] + 13, starts[0] - shift)
        for shift, starts in starts_by_shift.items()
    ]


@BOTH_JOIN_STRATEGIES
def test_overlaps_match_brute_force_across_chunks(spark, seeds):
    rng = random.Random(0)
    items = [random_words(1, 13), random_words(2, 30), random_words(3, 220)]
    texts = []
    for seed in range(10, 40):
        passage = rng.choice(items)[-rng.randint(13, 50) :]
        edited = ["other" if rng.random() < 0.17 else word for word in passage]
        texts.append(
            [
                *random_words(seed, rng.randint(165, 195)),
                *edited,
                *random_words(-seed, seed % 3),
            ]
        )
    expected = sorted(
        (doc_id, item_id, *overlap)
        for doc_id, words in enumerate(texts)
        for item_id, item in enumerate(items)
        for overlap in reference_overlaps(words, item)
    )
    assert 10 < len(expected) < 30
    overlaps_df = find_overlaps(
        make_documents(spark, list(map(" ".join, texts))),
        make_documents(spark, list(map(" ".join, items)), "item_id"),
        seeds,
    )
    assert collect_rows(overlaps_df) == expected


def reference_covered_positions(words: list[str], items: list[list[str]]) -> set[int]:
    windows = {
        tuple(item[pos : pos + 13]) for item in items for pos in range(len(item) - 12)
    }
    return {
        pos + offset
        for pos in range(len(words) - 12)
        if any(
            sum(map(str.__ne__, words[pos : pos + 13], window)) <= 2
            for window in windows
        )
        for offset in range(13)
    }


@BOTH_JOIN_STRATEGIES
def test_spans_match_brute_force_when_items_share_text(spark, seeds):
    rng = random.Random(1)
    prompt = random_words(1, 24)
    items = [
        [*random_words(-seed, seed % 9), *prompt, *random_words(seed, 12)]
        for seed in range(100, 120)
    ]
    items += [["zero"] * 210, items[0], prompt[:13]]
    texts = [["zero"] * 400, [*random_words(2, 20), *prompt[:10], *random_words(3, 20)]]
    for seed in range(10, 30):
        passage = [
            *rng.choice(items)[:40],
            *random_words(seed, seed % 4),
            *rng.choice(items)[-30:],
        ]
        edited = ["other" if rng.random() < 0.12 else word for word in passage]
        texts.append([*random_words(seed + 500, rng.randint(150, 195)), *edited])
    marked_rows = mark_contaminated(
        make_documents(spark, list(map(" ".join, texts))),
        make_documents(spark, list(map(" ".join, items)), "item_id"),
        seeds,
    ).collect()
    assert {row.n_overlaps for row in marked_rows} >= {0, 1, 2}
    for row in marked_rows:
        expected = reference_covered_positions(texts[row.doc_id], items)
        assert [pos for span in row.overlaps for pos in range(*span)] == sorted(
            expected
        )
        assert row.n_overlaps == sum(pos - 1 not in expected for pos in expected)


def test_marking_does_not_shuffle_words_or_document_item_pairs(spark, monkeypatch):
    step_dfs = []
    original_stored = decontamination.stored
    monkeypatch.setattr(
        decontamination, "stored", lambda df: step_dfs.append(df) or original_stored(df)
    )
    docs_df = make_documents(spark, [text(0, 20)])
    mark_contaminated(docs_df, docs_df.toDF("item_id", "text"))
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString() for df in step_dfs
    )
    shuffles = re.findall(r"Exchange hashpartitioning\(id_hash.*", plans)
    assert shuffles and not re.search("words|item|piece", "".join(shuffles))


def test_matches_with_any_two_substitutions_but_not_three(spark):
    item = random_words(0, 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("x" if pos in replaced else item[pos] for pos in range(13))
        for replaced in substitutions
    ]
    marked_df = mark_contaminated(
        make_documents(spark, texts), make_documents(spark, [text(0, 13)], "item_id")
    )
    assert collect_rows(marked_df, "doc_id", "contaminated") == [
        (doc_id, len(replaced) == 2) for doc_id, replaced in enumerate(substitutions)
    ]


@BOTH_JOIN_STRATEGIES
def test_short_items_match_in_full_with_proportional_substitution_limit(spark, seeds):
    items = [[f"w{size}x{pos}" for pos in range(size)] for size in range(13)]
    texts = []
    expected = []
    for size, item in enumerate(items[1:], start=1):
        for replaced in [
            (),
            *combinations(range(size), 1),
            *combinations(range(size), 2),
        ]:
            prefix = random_words(len(texts), [0, 3, 188][len(texts) % 3])
            if len(replaced) <= (size >= 7):
                expected.append((len(texts), size, len(prefix), len(prefix) + size, 0))
            texts.append(
                [
                    *prefix,
                    *("x" if pos in replaced else item[pos] for pos in range(size)),
                ]
            )
    docs_df = make_documents(spark, list(map(" ".join, texts)))
    benchmark_df = make_documents(spark, list(map(" ".join, items)), "item_id")
    assert collect_rows(find_overlaps(docs_df, benchmark_df, seeds)) == expected


def test_scans_documents_once_for_large_benchmark(spark, tmp_path):
    make_documents(spark, [text(0, 20)]).write.parquet(str(tmp_path / "corpus"))
    benchmark_df = make_documents(
        spark, [text(seed, 500) for seed in range(9)], "item_id"
    )
    docs_df = spark.read.parquet(str(tmp_path / "corpus"))
    overlaps_df = find_overlaps(docs_df, benchmark_df, SpacedSeeds(broadcast_words=100))
    assert (
        overlaps_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("parquet [doc_id")
        == 1
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SpacedSeeds(masks=("111111",))


def test_plans_have_no_python_udfs_or_cross_joins(spark, monkeypatch):
    step_dfs = []
    original_stored = decontamination.stored
    monkeypatch.setattr(
        decontamination, "stored", lambda df: step_dfs.append(df) or original_stored(df)
    )
    docs_df = make_documents(spark, [text(0, 20)])
    step_dfs.append(mark_contaminated(docs_df, docs_df.toDF("item_id", "text")))
    for df in step_dfs:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)


def test_handles_edge_cases(spark):
    items = [
        (1, text(1, 20)),
        (1, text(1, 20)),
        (None, text(2, 8)),
        (3, text(3, 7)),
        (4, None),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, f"{text(9, 200_000)} {text(1, 13)}"),
        *[(4, text(1, 20).upper().replace(" ", ",\n"))] * 2,
        (5, f"{text(2, 6)} other words"),
        (6, f"{text(3, 7)} other words"),
        (None, f"see {text(2, 8)}"),
    ]
    docs_df = with_colliding_columns(
        make_documents(spark, rows), "n_overlaps", "item_id"
    )
    benchmark_df = with_colliding_columns(
        make_documents(spark, items, "item_id"), "doc_id"
    )
    marked_df = mark_contaminated(docs_df, benchmark_df)
    expected = [(1, 0), (2, 0), (3, 1), (4, 1), (4, 1), (5, 0), (6, 1), (None, 1)]
    assert collect_rows(marked_df, "doc_id", "n_overlaps") == expected
    assert_columns_preserved(marked_df)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert collect_rows(clean_df, "doc_id", "n_overlaps") == [
        (doc_id, "mine") for doc_id in (1, 2, 5)
    ]
    assert (
        drop_contaminated(docs_df, benchmark_df, SpacedSeeds(min_words=8)).count() == 4
    )
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(rows)
    assert mark_contaminated(docs_df.limit(0), benchmark_df).isEmpty()
