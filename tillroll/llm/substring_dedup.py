"""Exact substring deduplication: remove long repeated word sequences using an FM-index per shard.

Querying every shard with every document would cost O(documents * shards), so the data is sharded by
content. A window's anchor is its minimizer (the n-gram with the lowest hash), which identical
windows share. Consecutive windows with the same anchor form a passage, and passages are partitioned
by anchor. Each shard indexes its passages and queries them against the index to find duplicates.
Passages with a unique anchor cannot repeat and are never sent to a shard.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import let
from tillroll.llm.arrays import to_list_array
from tillroll.llm.fm_index import FmIndex
from tillroll.llm.steps import (
    DOCUMENT_KEY,
    make_arrow_udf,
    document_key,
    stored,
    with_document_results,
)
from tillroll.llm.words import (
    SPANS_TYPE,
    WordBatch,
    extract_matches,
    merge_spans,
    words,
)
from tillroll.operators.joins import aggregate_for_skew_join, spread
from tillroll.session import get_parallelism

RUNS_TYPE = (
    "array<struct<start:int, length:int, anchor:long, sightings:int, wording:int>>"
)
PASSAGE_KEY = ["route", "digest"]
MAX_ANCHOR_SHARE = 0.03


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in the `width` hashes starting at each position."""
    keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys[:-step] = np.minimum(keys[:-step], keys[step:])
        current_width += step
    return keys.astype(np.uint32)


def _find_anchored_runs(texts: pa.Array, window: int) -> pa.Array:
    """Return each text's passages as `RUNS_TYPE`; every window belongs to exactly one passage.

    `sightings` is 2 if the anchor recurs within the passage. `wording` is a short content hash used
    to estimate the number of distinct passages per anchor.
    """
    batch = WordBatch(texts)
    ngram_size = window // 3 + 1
    hashes = batch.gram_hashes(ngram_size)
    starts = np.flatnonzero(batch.remaining() >= window)
    anchor_positions = _sliding_argmin(hashes, window - ngram_size + 1)[starts]
    anchors = hashes[anchor_positions]
    text_idx = np.searchsorted(batch.bounds, starts, "right") - 1

    is_run_start = (anchors != np.roll(anchors, 1)) | (
        np.diff(text_idx, prepend=-1) != 0
    )
    indices = np.arange(len(starts))
    # Repetitive text can keep the same anchor indefinitely, so cap the passage length.
    first = np.flatnonzero(
        (indices - np.maximum.accumulate(indices * is_run_start)) % window == 0
    )
    last = np.append(first, len(starts))[1:] - 1
    prefix_sums = np.cumsum(hashes)
    content_hashes = (
        prefix_sums[starts[last] + window - ngram_size]
        - (prefix_sums - hashes)[starts[first]]
    )
    fields = {
        "start": (starts[first] - batch.bounds[text_idx[first]]).astype(np.int32),
        "length": (last - first + window).astype(np.int32),
        "anchor": anchors[first].view(np.int64),
        "sightings": (anchor_positions[first] != anchor_positions[last]).astype(
            np.int32
        )
        + 1,
        "wording": content_hashes.astype(np.int32),
    }
    runs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return to_list_array(
        np.searchsorted(text_idx[first], np.arange(len(texts) + 1)), runs
    )


def _extract_passages(all_words: Column, run: Column, window: int) -> Column:
    """Return the run as one passage, or one unanchored passage per window if its anchor is skewed."""

    def build_passage(start: Column, length: Column, anchor: Column) -> Column:
        text = F.array_join(F.slice(all_words, start + 1, length), " ")
        return F.struct(
            start.alias("start"),
            length.alias("length"),
            anchor.alias("anchor"),
            text.alias("text"),
        )

    starts = F.sequence(run["start"], run["start"] + run["length"] - window)
    windows = F.transform(
        starts,
        lambda start: build_passage(start, F.lit(window), F.lit(None).cast("long")),
    )
    full_passage = F.array(build_passage(run["start"], run["length"], run["anchor"]))
    return F.when(run["crowded"], windows).otherwise(full_passage)


def _find_candidate_passages(
    documents: DataFrame, window: int, shard_words: int
) -> DataFrame:
    """Find passages that may contain duplicates. Identical windows get the same `route` key."""
    texts = documents.select(*document_key(), "text")
    find_runs = partial(_find_anchored_runs, window=window)
    runs_udf = make_arrow_udf(documents.sparkSession, find_runs, RUNS_TYPE)
    runs = stored(texts.select(*DOCUMENT_KEY, F.inline(runs_udf("text"))))

    # A common phrase can anchor enough distinct passages to skew its shard.
    is_skewed = (
        F.approx_count_distinct("wording", 0.3) * window
        > MAX_ANCHOR_SHARE * shard_words
    )
    anchors = aggregate_for_skew_join(
        runs, "anchor", F.sum("sightings").alias("seen"), is_skewed.alias("crowded")
    )
    candidate_runs = stored(
        runs.join(anchors.filter("seen > 1"), "anchor")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.collect_set(F.struct("start", "length", "anchor", "crowded")).alias(
                "runs"
            )
        )
        .withColumn("runs", F.sort_array("runs"))
    )
    passages = let(
        words("text"),
        lambda tokens: F.flatten(
            F.transform("runs", lambda run: _extract_passages(tokens, run, window))
        ),
    )
    return (
        texts.join(candidate_runs, DOCUMENT_KEY)
        .select(*DOCUMENT_KEY, F.inline(passages))
        .withColumn("route", F.coalesce("anchor", F.xxhash64("text")))
        .withColumn("digest", F.xxhash64("length", "text"))
        .drop("anchor")
    )


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Find the maximal repeated intervals of at least `window` words in a shard's passages."""
    batch = WordBatch(shard["text"])
    token_ids = np.insert(batch.codes + 1, batch.bounds[1:], 0)
    bounds = batch.bounds + np.arange(len(batch.bounds))
    index = FmIndex(
        token_ids, np.repeat(shard["is_copied"].to_numpy(), np.diff(bounds))
    )
    lengths = index.matching_statistics(token_ids, window)
    starts = np.flatnonzero((lengths >= window) & (lengths >= np.roll(lengths, 1)))
    passage_idx = np.searchsorted(bounds, starts, "right") - 1
    offsets = (starts - bounds[passage_idx]).astype(np.int32)
    matches = shard.select(PASSAGE_KEY).take(passage_idx)
    return matches.append_column("offset", [offsets]).append_column(
        "matched", [lengths[starts]]
    )


def _find_repeated_spans(
    documents: DataFrame, window: int, shard_words: int
) -> DataFrame:
    """Return the merged `spans` of repeated words for each `DOCUMENT_KEY` that has any."""
    passages = stored(_find_candidate_passages(documents, window, shard_words))
    estimated_words = (
        passages.agg(F.approx_count_distinct("digest") * F.avg("length")).first()[0]
        or 0
    )
    num_shards = max(
        int(estimated_words / shard_words) + 1, get_parallelism(documents.sparkSession)
    )
    distinct_passages = (
        passages.groupBy(*PASSAGE_KEY, "text")
        .agg((F.count("*") > 1).alias("is_copied"))
        .withColumn("shard", F.pmod(F.xxhash64("route"), F.lit(num_shards)))
    )
    intervals = (
        spread(distinct_passages, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _search_shard(shard, window),
            "route long, digest long, offset int, matched int",
        )
    )
    start = F.col("start") + F.col("offset")
    span = F.struct(start.alias("start"), (start + F.col("matched")).alias("end"))
    return stored(
        passages.join(stored(intervals), PASSAGE_KEY)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set(span).alias("spans"))
        .withColumn("spans", merge_spans(F.col("spans")))
    )


def _remove_spans(spans: Column, tokens: Column) -> Column:
    """Concatenate the tokens outside `spans`. Each token includes its trailing whitespace."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.size(tokens))
    segments = F.zip_with(
        starts, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
    )
    return F.array_join(F.flatten(segments), "")


def remove_repeated_substrings(
    documents: DataFrame, window: int = 50, shard_words: int = 500_000
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    repeats within a document, and duplicates are detected on the original input. Each row is
    returned with its deduplicated `text`, the `removed` spans (zero-based word offsets, end
    exclusive) and their total length `n_removed`. Remaining words keep their trailing whitespace.
    Each index holds about `shard_words` words, which bounds task memory without affecting the result.

    Null, empty and short texts are unchanged, and long texts are searched in full. Ids do not affect
    matching and may be null or duplicated; duplicate rows count as repeats. Other columns are
    preserved, but existing columns with the output names are overwritten. Empty input returns an
    empty result.
    """

    def build_output_columns(result: Column) -> dict[str, Column]:
        spans = F.coalesce(result["spans"], F.array().cast(SPANS_TYPE))
        deduplicated_text = let(
            extract_matches("text", r"\S+\s*"),
            lambda tokens: _remove_spans(spans, tokens),
        )
        return {
            "text": F.when(F.size(spans) > 0, deduplicated_text).otherwise(
                F.col("text")
            ),
            "removed": spans,
            "n_removed": F.aggregate(
                spans,
                F.lit(0).cast("long"),
                lambda acc, span: acc + span["end"] - span["start"],
            ),
        }

    return with_document_results(
        documents,
        _find_repeated_spans(documents, window, shard_words),
        build_output_columns,
    )
