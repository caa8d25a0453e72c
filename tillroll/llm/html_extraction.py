"""Extract a page's main text as its maximum-scoring subsequence (Pasternack and Roth, 2009).

Each token has features, called cues. For a tag, these are its name and its neighbours. For a text
run, they are its paragraph's element and length and the names of the enclosing elements. Both also
record high link density. A logistic regression trained on labelled pages maps the cues to the
probability that the token is in the main text. A word scores that probability (positive), and a tag
a multiple of its logarithm (negative). A single linear scan finds the span with the highest sum.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import or_empty
from tillroll.llm import html_tokens
from tillroll.llm.html_tokens import (
    HEADING_TAGS,
    INLINE_TAGS,
    TEXT_BLOCK_TAGS,
    WORDS,
    Token,
    tokenize,
)
from tillroll.llm.steps import make_arrow_udf, bounded_sample
from tillroll.operators.joins import spread

# A tag with a 50% probability of being in the main text costs about two words.
TAG_SCALE = 3
# Text within the best span is an inset (embedded boilerplate, such as an advert) if its hint
# weights sum to at most the first threshold and its overall probability is below the second.
INSET_HINTS, INSET_PROBABILITY = -4, 0.1
TEXT_TAGS = INLINE_TAGS | TEXT_BLOCK_TAGS
MAX_RUN_WORDS = 7

# Prior log-odds weight of each cue, used as the starting point for training.
PRIOR_WEIGHTS = {
    html_tokens.MARKED: 16,
    html_tokens.BESIDE: -16,
    html_tokens.CALLED_FURNITURE: -40,
    html_tokens.PARTLY_FURNITURE: -2,
    "among links": -3,
    **{f"<{slash}{name}>": 4 for name in TEXT_TAGS for slash in ("", "/")},
    **{f"words in {name}": 2 for name in TEXT_BLOCK_TAGS},
    **{f"under 2^{bits} words": (bits - 3) / 2 for bits in range(MAX_RUN_WORDS + 1)},
}
CUE_COUNTS_TYPE = "array<struct<cues:array<string>, inside:long, total:long>>"
CUE_COUNT_FIELDS = {
    "cues": pa.list_(pa.string()),
    "inside": pa.int64(),
    "total": pa.int64(),
}

Cues = tuple[str, ...]


def _extract_token_cues(tokens: list[Token]) -> Iterator[tuple[Token, int, Cues]]:
    """Yield (token, word count, cues) for each token, skipping whitespace-only text."""
    counted_tokens = [
        (token, n_words)
        for token in tokens
        if (n_words := len(token.text.split())) or token.kind != WORDS
    ]
    word_counts = Counter()
    link_word_counts = Counter()
    for token, n_words in counted_tokens:
        word_counts[token.block] += n_words
        link_word_counts[token.block] += n_words * token.in_link
    blocks = [token.block for token, n_words in counted_tokens if n_words]
    kinds = ["", *(token.kind for token, _ in counted_tokens), ""]
    n_runs = 0
    for i, (token, n_words) in enumerate(counted_tokens if blocks else ()):
        if n_words:
            bits = min(word_counts[token.block].bit_length(), MAX_RUN_WORDS)
            cues = f"words in {token.parent}", f"under 2^{bits} words"
        else:
            tag = f"<{token.kind}>"
            cues = tag, f"{kinds[i]} {tag}", f"{tag} {kinds[i + 2]}"
        # Assign a closing tag to the preceding text and an opening tag to the following text.
        block = blocks[min(max(n_runs - (token.kind[0] == "/"), 0), len(blocks) - 1)]
        if 2 * link_word_counts[block] > word_counts[block]:
            cues = "among links", *(f"linked {cue}" for cue in cues)
        place_cues = () if token.place == html_tokens.UNMARKED else (token.place,)
        yield token, n_words, (
            *cues,
            *place_cues,
            *(sorted(token.hints) if n_words else ()),
        )
        n_runs += n_words > 0


def _log_sigmoid(log_odds: float) -> float:
    return min(log_odds, 0) - math.log1p(math.exp(-abs(log_odds)))


@dataclass(frozen=True)
class ContentWeights:
    """Per-cue log-odds weights of the main text classifier. Unknown cues have zero weight."""

    weights: dict[str, float]

    def _weigh(self, cues: Iterable[str]) -> float:
        return sum([self.weights.get(cue, 0) for cue in cues])

    def scored(self, tokens: list[Token]) -> list[tuple[Token, int, float]]:
        """Return (token, word count, score) for each tag and text run."""
        scored_tokens = []
        for token, n_words, cues in _extract_token_cues(tokens):
            log_prob = _log_sigmoid(self._weigh(cues))
            score = n_words * math.exp(log_prob) if n_words else TAG_SCALE * log_prob
            scored_tokens.append((token, n_words, score))
        return scored_tokens

    def main_text(self, page: str) -> str:
        """Return the paragraphs that overlap the highest-scoring span, excluding insets."""
        tokens = tokenize(page)
        scored_tokens = self.scored(tokens)
        start, end = find_max_subarray(score for _, _, score in scored_tokens)
        if start == end:
            return ""
        insets = {
            token
            for token, n_words, score in scored_tokens
            if n_words
            and score < n_words * INSET_PROBABILITY
            and self._weigh(token.hints) <= INSET_HINTS
        }
        first, last = scored_tokens[start][0], scored_tokens[end - 1][0]
        # Include a preceding title: a short one scores too low to offset the intervening tags.
        previous = next(
            (token for token, n_words, _ in reversed(scored_tokens[:start]) if n_words),
            first,
        )
        is_title = previous.parent in HEADING_TAGS and first.parent not in HEADING_TAGS
        if is_title and previous.place == first.place:
            first = previous
        span_tokens = (
            token
            for token in tokens
            if token.text and first.block <= token.block <= last.block
        )
        return "\n".join(
            _extract_paragraphs(
                token for token in span_tokens if token not in insets
            ).values()
        )


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return (start, end) of the first maximum-sum subarray, or (0, 0) if no sum is positive."""
    best_sum = 0.0
    bounds = (0, 0)
    current_sum = 0.0
    start = 0
    for end, score in enumerate(scores, start=1):
        current_sum += score
        if current_sum > best_sum:
            best_sum, bounds = current_sum, (start, end)
        elif current_sum <= 0:
            current_sum, start = 0.0, end
    return bounds


def _extract_paragraphs(tokens: Iterable[Token]) -> dict[int, str]:
    """Map each non-empty block to its whitespace-normalized text."""
    blocks = groupby(tokens, attrgetter("block"))
    block_words = (
        (block, "".join(token.text for token in group).split())
        for block, group in blocks
    )
    return {block: " ".join(words) for block, words in block_words if words}


def _strip_semantic_markup(tokens: list[Token], allowed_tags: set[str]) -> list[Token]:
    """Clear each token's `place` and `hints`, and replace tags not in `allowed_tags` with `div`."""

    def normalize_tag(kind: str) -> str:
        is_allowed = kind == WORDS or kind.lstrip("/") in allowed_tags
        return kind if is_allowed else "/div" if kind.startswith("/") else "div"

    empty_annotations = html_tokens.UNMARKED, frozenset()
    return [
        Token(
            normalize_tag(token.kind),
            token.text,
            token.block,
            normalize_tag(token.parent),
            token.in_link,
            *empty_annotations,
        )
        for token in tokens
    ]


def _count_cues(page: str, main_text: str | None = None) -> list[tuple[Cues, int, int]]:
    """Count the main text tokens and total tokens for each cue combination on a page.

    Without `main_text`, labels are derived from the page's semantic markup. In that case only
    variants with that markup stripped are counted, to avoid label leakage.
    """
    tokens = tokenize(page)
    variants = [
        _strip_semantic_markup(tokens, TEXT_TAGS),
        _strip_semantic_markup(tokens, INLINE_TAGS | {"br"}),
    ]
    if main_text is None:
        marked_tokens = (token for token in tokens if token.place == html_tokens.MARKED)
        main_blocks = set(
            _extract_paragraphs(
                token
                for token in marked_tokens
                if html_tokens.CALLED_FURNITURE not in token.hints
            )
        )
    else:
        paragraphs = _extract_paragraphs(tokens)
        blocks = list(paragraphs)
        lines = main_text.split("\n")
        matches = SequenceMatcher(
            None, list(paragraphs.values()), lines
        ).get_matching_blocks()
        main_blocks = {
            block for start, _, n in matches for block in blocks[start : start + n]
        }
        variants.append(tokens)

    inside_counts, total_counts = Counter(), Counter()
    for variant in variants if main_blocks else ():
        token_cues = list(_extract_token_cues(variant))
        main_indices = [
            i
            for i, (token, n_words, _) in enumerate(token_cues)
            if n_words and token.block in main_blocks
        ]
        for i, (token, n_words, cues) in enumerate(token_cues):
            total_counts[cues] += 1
            inside_counts[cues] += (
                token.block in main_blocks
                if n_words
                else main_indices[0] < i < main_indices[-1]
            )
    return [(cues, inside_counts[cues], count) for cues, count in total_counts.items()]


def _fit_logistic_regression(
    examples: pa.Table, n_iterations: int = 300
) -> dict[str, float]:
    """Fit logistic regression by Newton steps, with a unit normal prior around `PRIOR_WEIGHTS`."""
    cue_lists = examples["cues"].combine_chunks()
    encoded = cue_lists.flatten().dictionary_encode()
    example_idx = cue_lists.value_parent_indices().to_numpy()
    cues = encoded.dictionary.to_pylist()
    cue_idx = encoded.indices.to_numpy()
    inside = examples["inside"].to_numpy()
    total = examples["total"].to_numpy()
    weights = priors = np.array([PRIOR_WEIGHTS.get(name, 0) for name in cues], float)
    for _ in range(n_iterations):
        probability = (1 + np.tanh(np.bincount(example_idx, weights[cue_idx]) / 2)) / 2
        # All weights are updated simultaneously, so damp the step by each example's cue count.
        curvature = total * probability * (1 - probability) * np.bincount(example_idx)
        gradient = (
            np.bincount(cue_idx, (inside - total * probability)[example_idx])
            + priors
            - weights
        )
        weights = weights + np.clip(
            gradient / (np.bincount(cue_idx, curvature[example_idx]) + 1), -1, 1
        )
    return dict(zip(cues, weights.tolist(), strict=True))


def _valid_utf8_html() -> Column:
    return F.make_valid_utf8(or_empty("html"))


def fit_content_weights(
    pages: DataFrame, max_pages: int = 2_000, max_examples: int = 100_000
) -> ContentWeights:
    """Fit cue weights on a sample of at most `max_pages` pages (`page_id`, `html`).

    Labels come from the `main_text` column, one paragraph per line. Without that column, pages
    that mark up their article are labelled from that markup. Tokens are counted by cue combination,
    and the `max_examples` most frequent combinations are used for training. Pages with a null or
    empty label are ignored. If no page has a label, the weights equal `PRIOR_WEIGHTS`.
    """
    spark = pages.sparkSession
    columns = ["page_id", "html", *{"main_text"}.intersection(pages.columns)]
    sample = spread(
        bounded_sample(pages.select(*columns), max_pages, "page_id"), "page_id"
    )

    def count_cues_batch(*texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_count_cues, *(array.to_pylist() for array in texts)),
            pa.list_(pa.struct(CUE_COUNT_FIELDS)),
        )

    cue_counts = make_arrow_udf(spark, count_cues_batch, CUE_COUNTS_TYPE)(
        _valid_utf8_html(), *map(or_empty, columns[2:])
    )
    examples = (
        sample.select(cue_counts.alias("tallies"))
        .select(F.inline("tallies"))
        .groupBy("cues")
        .agg(F.sum("inside").alias("inside"), F.sum("total").alias("total"))
        .orderBy(F.desc("total"), "cues")
        .limit(max_examples)
    )
    return ContentWeights(PRIOR_WEIGHTS | _fit_logistic_regression(examples.toArrow()))


def with_main_text(pages: DataFrame, weights: ContentWeights) -> DataFrame:
    """Add `text`: the article from the full `html`, without menus, adverts, comments or markup.

    Character references are decoded, whitespace within a paragraph is collapsed, and paragraphs
    are joined with line feeds. Null, empty and boilerplate-only pages produce an empty string.
    Ties between spans go to the first. Each row is processed independently, regardless of its
    other columns or any duplicates. Other columns are preserved, but an existing `text` column
    is overwritten. Empty input produces an empty result.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(weights.main_text, html_batch.to_pylist()), pa.string())

    return pages.withColumn(
        "text",
        make_arrow_udf(pages.sparkSession, extract_batch, "string")(_valid_utf8_html()),
    )
