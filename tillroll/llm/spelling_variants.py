"""Group rare spellings under much more frequent words at edit distance 1.

The vocabulary forms a frequency-vector trie that is never materialized in a single task. Spark
traverses the upper levels: each word emits a visit row for every node within its edit budget, and
the visits are shuffled by node. Subtrees with few enough visits are searched within one task.
Oversized nodes are expanded further, and oversized leaves are split into tiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import or_zero
from tillroll.functions.vectors import from_matrix
from tillroll.llm import groups
from tillroll.llm.frequency_trie import (
    BOTH,
    NOTHING,
    LetterGroups,
    PackedWords,
    find_one_edit_pairs,
)
from tillroll.llm.steps import make_arrow_udf, stored
from tillroll.llm.words import ascii_lower, extract_matches
from tillroll.operators.joins import spread
from tillroll.session import get_parallelism

LATIN_LETTER_PATTERN = "[A-Za-zÀ-ÿ]"
LEVELS_PER_SHUFFLE = 4
# Maximum number of letters assigned to groups by frequency; the rest are assigned by code point.
MAX_BALANCED_LETTERS = 1024
PAIR_COLUMNS = ["word", "n", "near", "near_n"]


@dataclass(frozen=True)
class VariantConfig:
    """Settings for filtering the vocabulary and choosing each word's preferred form.

    A word needs at least `min_length` code points and `min_count` occurrences. Its preferred form
    must be at least `dominance` times as frequent. `letter_groups` sets the trie depth, and
    `subtree_rows` caps the visits in a subtree searched by one task; neither affects the result.
    """

    min_length: int = 7
    min_count: int = 2
    dominance: int = 10
    letter_groups: int = 16
    subtree_rows: int = 200_000

    def __post_init__(self):
        if self.dominance <= 1 or self.min_length < 1:
            raise ValueError(
                "a form must be more common than its variant, and a word not empty"
            )


def latin_words(documents: DataFrame, min_length: int = 1) -> DataFrame:
    """Return one row (`doc_id`, `word`) per maximal run of Latin-1 letters, lowercasing A-Z.

    Words shorter than `min_length` are skipped. Texts are never truncated, null or empty texts
    produce no words, and duplicate rows are processed separately.
    """
    word = F.explode(
        extract_matches("text", f"{LATIN_LETTER_PATTERN}{{{min_length},}}")
    ).alias("word")
    return documents.select("doc_id", word).withColumn("word", ascii_lower("word"))


def _build_letter_groups(vocabulary: DataFrame, size: int) -> LetterGroups:
    letters = vocabulary.select(F.explode(F.split("word", "")).alias("letter"))
    letter_counts = letters.groupBy("letter").count().orderBy(F.desc("count"), "letter")
    return LetterGroups.balanced(
        size, letter_counts.limit(MAX_BALANCED_LETTERS).collect()
    )


def _edit_transitions(levels: range) -> Column:
    """Build a lookup from edit budget state to the paths through `levels` and their next states."""

    def generate_transitions(edits_used: int) -> Iterator[Column]:
        remaining_deltas = (1, -1)[edits_used:]
        for num_edits in range(len(remaining_deltas) + 1):
            for edited_levels in combinations(levels, num_edits):
                deltas = dict(zip(edited_levels, remaining_deltas, strict=False))
                steps = [
                    F.lit(deltas.get(level, 0)).alias(f"step_{level}")
                    for level in levels
                ]
                yield F.struct(
                    F.lit(edits_used + num_edits).alias("spent_after"), *steps
                )

    return F.array(
        *[F.array(*generate_transitions(edits_used)) for edits_used in range(BOTH + 1)]
    )


def _descend_trie(visits: DataFrame, levels: range) -> DataFrame:
    """Expand each visit to the descendant nodes reachable through `levels`."""
    edges = [F.get("counts", level) + F.col(f"step_{level}") for level in levels]
    expanded = visits.select("*", F.inline(F.get(_edit_transitions(levels), "spent")))
    return expanded.filter(F.least(F.lit(0), *edges) == 0).select(
        "word",
        "n",
        "counts",
        F.xxhash64("subtree", *edges).alias("subtree"),
        F.col("spent_after").alias("spent"),
    )


def _search_subtrees(visits: pa.Table, letters: LetterGroups, depth: int) -> pa.Table:
    visits = visits.sort_by("subtree")
    words = PackedWords(visits["word"])
    sides = visits["side"].to_numpy()
    _, roots = np.unique(visits["subtree"].to_numpy(), return_inverse=True)
    pair_batches = find_one_edit_pairs(
        words, roots, letters.counts(words)[:, depth:], visits["spent"].to_numpy()
    )
    pairs = np.hstack([np.zeros((2, 0), np.int64), *pair_batches])
    pairs, word_counts = pairs[:, sides[pairs].sum(axis=0) == 0], visits.select(
        ["word", "n"]
    )
    return pa.table(
        [column for indices in pairs for column in word_counts.take(indices).columns],
        PAIR_COLUMNS,
    )


def _searched(visits: DataFrame, letters: LetterGroups, depth: int) -> DataFrame:
    """Search each `part`'s subtrees for pairs at edit distance 1 whose `side` values sum to 0."""
    partitioned = spread(
        visits.select("part", "subtree", "word", "n", "spent", "side"), "part"
    )
    return stored(
        partitioned.groupBy("part").applyInArrow(
            lambda partition: _search_subtrees(partition, letters, depth),
            "word string, n long, near string, near_n long",
        )
    )


def _assign_tiles(visits: DataFrame, tile_rows: int) -> DataFrame:
    members = visits.withColumns({"bucket": F.col("subtree"), "node": F.col("word")})
    tiles = groups.assign_tiles(
        members, load=F.lit(2 / tile_rows), settled=F.col("spent") != NOTHING
    )
    side = F.signum(
        2 * F.col("block") - F.col("left_block") - F.col("right_block")
    ).cast("int")
    tile_id = F.xxhash64(*groups.TILE_KEY)
    return tiles.withColumns({"part": tile_id, "subtree": tile_id, "side": side})


def find_near_words(
    vocabulary: DataFrame, config: VariantConfig | None = None
) -> DataFrame:
    """Find all pairs at edit distance 1 in a vocabulary of distinct words (`word`, `n`).

    Each pair is returned once, with the second word in `near` and its count in `near_n`.
    """
    config = config or VariantConfig()
    spark = vocabulary.sparkSession
    letters = _build_letter_groups(vocabulary, config.letter_groups)
    pair_dfs = []
    counts_udf = make_arrow_udf(
        spark,
        lambda words: from_matrix(letters.counts(PackedWords(words))),
        "array<long>",
    )
    visits = stored(vocabulary.select("word", "n", counts_udf("word").alias("counts")))
    visits = visits.withColumns({"subtree": F.lit(0), "spent": F.lit(NOTHING)})
    for start in range(0, letters.size, LEVELS_PER_SHUFFLE):
        levels = range(start, min(start + LEVELS_PER_SHUFFLE, letters.size))
        visits = _descend_trie(visits, levels)
        is_oversized = F.col("visits") > config.subtree_rows
        nodes = visits.groupBy("subtree").agg(
            F.count("*").alias("visits"), F.min("spent").alias("least_spent")
        )
        nodes = stored(
            nodes.filter(F.col("least_spent") == NOTHING).drop("least_spent")
        )
        num_visits, num_oversized = nodes.agg(
            or_zero(F.sum("visits")), F.count_if(is_oversized)
        ).first()

        num_partitions = max(
            get_parallelism(spark), 2 * num_visits // config.subtree_rows
        )
        partition_columns = {
            "part": F.pmod("subtree", F.lit(num_partitions)),
            "side": F.lit(0),
        }
        small_subtrees = visits.join(
            nodes.filter(~is_oversized), "subtree", "left_semi"
        )
        pair_dfs.append(
            _searched(
                small_subtrees.withColumns(partition_columns), letters, levels.stop
            )
        )
        if not num_oversized:
            break
        visits = stored(visits.join(nodes.filter(is_oversized), "subtree", "left_semi"))
    else:
        pair_dfs.append(
            _searched(_assign_tiles(visits, config.subtree_rows), letters, letters.size)
        )
    return reduce(DataFrame.union, pair_dfs)


def _find_roots(forms: DataFrame) -> DataFrame:
    """Resolve the `root` of every word that has a `form`, using pointer doubling."""
    links = forms.dropna(subset="form").select("word", F.col("form").alias("root"))
    while True:
        joined = stored(links.join(links.toDF("root", "further"), "root", "left"))
        links = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.dropna(subset="further").isEmpty():
            return links


def group_spelling_variants(
    occurrences: DataFrame, config: VariantConfig | None = None
) -> DataFrame:
    """Return one row per distinct `word` in `occurrences`, with its canonical spelling.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. `n`
    is the word's frequency and `n_near` its number of neighbours. `form` and `form_n` hold the most
    frequent neighbour and its count if it meets the `dominance` ratio; otherwise both are null.
    Ties go to the first word in code point order. `root` is the end of the chain of `form` links,
    or the word itself if it has no `form`.

    Null, empty, short and rare words are excluded; there is no maximum word length. Duplicate rows
    count as separate occurrences. Other columns are ignored, and empty input returns an empty result.
    """
    config = config or VariantConfig()
    vocabulary = stored(
        occurrences.groupBy(F.make_valid_utf8("word").alias("word"))
        .agg(F.count_if(F.length("word") >= config.min_length).alias("n"))
        .filter(F.col("n") >= max(config.min_count, 1))
    )
    forward_edge = F.struct("word", (-F.col("near_n")).alias("rarity"), "near")
    reverse_edge = F.struct(
        F.col("near").alias("word"),
        (-F.col("n")).alias("rarity"),
        F.col("word").alias("near"),
    )
    neighbours = (
        find_near_words(vocabulary, config)
        .select(F.inline(F.array(forward_edge, reverse_edge)))
        .groupBy("word")
        .agg(
            F.count("*").alias("n_near"),
            F.min(F.struct("rarity", "near")).alias("best"),
        )
    )
    best_count = -F.col("best.rarity")
    is_dominant = best_count >= config.dominance * F.col("n")
    forms = stored(
        vocabulary.join(neighbours, "word", "left").select(
            "word",
            F.when(is_dominant, F.col("best.near")).alias("form"),
            "n",
            or_zero("n_near").alias("n_near"),
            F.when(is_dominant, best_count).alias("form_n"),
        )
    )
    root = F.coalesce("root", "word").alias("root")
    with_roots = forms.join(_find_roots(forms), "word", "left")
    return with_roots.select("word", "form", root, "n", "n_near", "form_n")
