"""Detect benchmark contamination in training documents using spaced seeds and DataFrame functions.

A seed hashes the words at the 1 positions of a mask and ignores those at the 0 positions. The masks
are chosen so that, wherever the allowed substitutions fall within a window, at least one mask
avoids them. Joining on the seeds therefore finds every overlap, and each hit is then verified word
by word.

A small benchmark is broadcast, and hits are verified in the task that finds them. For a large one,
only a bitmap of its seeds is broadcast as a prefilter. The hits that pass it are shuffled with
their context words, so that the join can split a skewed key (a common phrase) across many tasks.
In both cases the documents are searched once.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import let
from tillroll.llm.steps import (
    DOCUMENT_KEY,
    document_key,
    prefilter_by_hash,
    stored,
    temp_column_name,
    with_document_results,
)
from tillroll.llm.words import SPANS_TYPE, extract_matches, merge_spans
from tillroll.operators.joins import prevent_broadcast

# Texts are split into overlapping chunks so that row size does not grow with text length.
CHUNK_WORDS = 192
ALIGNMENT_KEY = [*DOCUMENT_KEY, "doc_id", "item_id", "shift"]
SEED_FILTER_WORDS = 1 << 21


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and the spaced seed masks used to detect overlaps.

    An overlap is `window` aligned words of which at most `substitutions` differ. A shorter item
    must match in full, with the same fraction of substitutions allowed, rounded down: by default
    one for 7 to 12 words and none for fewer. Increase `min_words` to exclude items short enough to
    match by chance. Words are lowercased runs of letters and digits. A benchmark of up to
    `broadcast_words` words is broadcast, which does not change the result.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 1
    masks: tuple[str, ...] = ("1111011", "111001011")
    broadcast_words: int = 1_000_000

    def __post_init__(self):
        placements = [
            {shift + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"the masks miss a window whose words {substituted} are substituted"
                )

    def run_for(self, words: int) -> int:
        """Return the exact-match run length guaranteed for a short item of length `words`."""
        return words // (words * self.substitutions // self.window + 1)


@dataclass(frozen=True)
class _Masks:
    """The masks from `seeds`, plus a contiguous mask for each short item length."""

    seeds: SpacedSeeds
    short_lengths: list[int]

    def item_lengths(self) -> dict[str, list[int]]:
        """Map each mask to the lengths of the items that use it, capped at `window`."""
        lengths = {mask: [self.seeds.window] for mask in self.seeds.masks}
        for num_words in self.short_lengths:
            lengths.setdefault("1" * self.seeds.run_for(num_words), []).append(
                num_words
            )
        return lengths

    @property
    def reach(self) -> int:
        """The maximum number of words that can precede a seed within a window."""
        return max(
            max(lengths) - len(mask) for mask, lengths in self.item_lengths().items()
        )


def _split_into_chunks(texts: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Split each `text` into chunks of `words` with an `offset`; every window fits in a chunk."""

    def build_chunks(words: Column) -> Column:
        offsets = F.sequence(F.lit(0), F.size(words), F.lit(CHUNK_WORDS))
        return F.transform(
            F.filter(offsets, lambda offset: offset < F.size(words)),
            lambda offset: F.struct(
                offset.alias("offset"),
                F.size(words).alias("total"),
                F.slice(words, offset + 1, CHUNK_WORDS + seeds.window - 1).alias(
                    "words"
                ),
            ),
        )

    chunks = let(extract_matches(F.lower("text"), r"[\p{L}\p{M}\p{N}]+"), build_chunks)
    return texts.select(*texts.drop("text").columns, F.inline(chunks))


def _with_seeds(chunks: DataFrame, masks: _Masks, of_items: bool = False) -> DataFrame:
    """Explode each chunk into one row per mask and position (`at`), with its `seed` hash."""
    position = F.col("at")
    size = F.size("words")
    lengths = masks.item_lengths()

    def hash_seed(mask_index: int, mask: str) -> Column:
        seed_words = [
            F.get("words", position + offset)
            for offset, bit in enumerate(mask)
            if bit == "1"
        ]
        mask_applies = position + len(mask) <= size
        if of_items:
            mask_applies &= F.least("total", F.lit(masks.seeds.window)).isin(
                lengths[mask]
            )
        return F.when(mask_applies, F.xxhash64(F.lit(mask_index), *seed_words))

    positions = F.sequence(
        F.lit(0), F.greatest(size - min(map(len, lengths)), F.lit(0))
    )
    hashes = F.array(
        *[hash_seed(mask_index, mask) for mask_index, mask in enumerate(lengths)]
    )
    seed_rows = chunks.withColumn("at", F.explode(positions)).withColumn(
        "seed", F.explode(hashes)
    )
    return seed_rows.dropna(subset="seed")


def _context_words(words: str, at: str, lookback: Column, seeds: SpacedSeeds) -> Column:
    """Return the slice covering all windows that start up to `lookback` words before a seed."""
    return F.slice(words, F.col(at) - lookback + 1, lookback + seeds.window)


def _trim_to_context(seed_rows: DataFrame, masks: _Masks) -> DataFrame:
    """Trim each seed's chunk to the words covered by its windows."""
    lookback = F.least("at", F.lit(masks.reach))
    words = _context_words("words", "at", lookback, masks.seeds)
    offset = F.col("offset") + F.col("at") - lookback
    return seed_rows.withColumns({"words": words, "offset": offset, "at": lookback})


def _find_seed_hits(
    chunks: DataFrame, items: DataFrame, masks: _Masks, fold: bool, small: bool
) -> DataFrame:
    """Join document chunks to items on `seed`; `fold` deduplicates item seeds by context."""
    item_renames = {name: f"item_{name}" for name in ("offset", "total", "words", "at")}
    doc_seeds = _with_seeds(chunks, masks)
    item_seeds = _with_seeds(items, masks, of_items=True)
    lookback = F.least("at", F.lit(masks.reach))
    window = F.least("total", F.lit(masks.seeds.window))
    context_hash = F.xxhash64(
        lookback, window, _context_words("words", "at", lookback, masks.seeds)
    )
    item_seeds = item_seeds.withColumn("wording", context_hash)

    def build_seed_index(df: DataFrame) -> DataFrame:
        df = df.dropDuplicates(["seed", "wording"]) if fold else df
        return df.drop("wording").withColumnsRenamed(item_renames)

    if small:
        seed_index = F.broadcast(
            build_seed_index(item_seeds.select("seed", "wording", "piece", "at"))
        )
        item_chunks = F.broadcast(items.withColumnsRenamed(item_renames))
        return doc_seeds.join(seed_index, "seed").join(item_chunks, "piece")
    seed_index = stored(build_seed_index(_trim_to_context(item_seeds, masks)))
    candidates, _ = prefilter_by_hash(
        doc_seeds, F.col("seed"), seed_index.select("seed"), SEED_FILTER_WORDS
    )
    return _trim_to_context(candidates, masks).join(
        prevent_broadcast(seed_index), "seed"
    )


def _verify_hits(hits: DataFrame, seeds: SpacedSeeds, max_lookback: int) -> DataFrame:
    """Return the windows (`start`, `end`) around each hit that meet the substitution limit."""
    lookback = F.least("at", "item_at", F.lit(max_lookback))
    position = F.col("offset") + F.col("at")
    aligned = hits.select(
        *DOCUMENT_KEY,
        "doc_id",
        "item_id",
        (position - F.col("item_offset") - F.col("item_at")).alias("shift"),
        (position - lookback).alias("first"),
        F.least("item_total", F.lit(seeds.window)).alias("window"),
        _context_words("words", "at", lookback, seeds).alias("own"),
        _context_words("item_words", "item_at", lookback, seeds).alias("theirs"),
    )
    window = F.col("window")
    size = F.least(F.size("own"), F.size("theirs"))
    max_mismatches = F.floor(window * seeds.substitutions / seeds.window)

    def find_matching_starts(mismatches: Column) -> Column:
        def is_match(start: Column) -> Column:
            window_mismatches = F.filter(
                mismatches, lambda at: (at >= start) & (at < start + window)
            )
            return (start + window <= size) & (
                F.size(window_mismatches) <= max_mismatches
            )

        return F.filter(F.sequence(F.lit(0), F.lit(max_lookback)), is_match)

    positions = F.sequence(F.lit(0), size - 1)
    mismatches = F.filter(positions, lambda at: F.get("own", at) != F.get("theirs", at))
    start = F.col("first") + F.col("step")
    windows = aligned.withColumn(
        "step", F.explode(let(mismatches, find_matching_starts))
    )
    return windows.select(
        *ALIGNMENT_KEY, start.alias("start"), (start + window).alias("end")
    )


def _find_overlapping_windows(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds, fold: bool
) -> DataFrame:
    """Find windows that overlap the benchmark. With `fold`, some matching items may be omitted."""
    items = _split_into_chunks(benchmark.select("item_id", "text").distinct(), seeds)
    items = items.filter(F.col("total") >= seeds.min_words)
    items = stored(items.withColumn("piece", F.monotonically_increasing_id()))
    short_lengths_agg = F.collect_set(
        F.when(F.col("total") < seeds.window, F.col("total"))
    )
    num_words, short_lengths = items.agg(
        F.sum(F.size("words")), short_lengths_agg
    ).first()
    masks = _Masks(seeds, sorted(short_lengths))
    chunks = _split_into_chunks(
        documents.select(*document_key(), "doc_id", "text"), seeds
    )
    hits = _find_seed_hits(
        chunks, items, masks, fold, small=(num_words or 0) <= seeds.broadcast_words
    )
    return _verify_hits(hits, seeds, masks.reach)


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds | None = None
) -> DataFrame:
    """Return one row per alignment of a document with an item of `benchmark` (`item_id`, `text`).

    `start` and `end` (exclusive) are word offsets in the document, spanning the first overlapping
    window to the last. `item_start` is the offset in the item that aligns with `start`. Duplicate
    rows are reported once. Text shared by several items is reported for each of them.
    """
    windows = _find_overlapping_windows(
        documents, benchmark, seeds or SpacedSeeds(), fold=False
    )
    bounds = F.min("start").alias("start"), F.max("end").alias("end")
    overlaps = windows.groupBy(*ALIGNMENT_KEY).agg(*bounds)
    item_start = (F.col("start") - F.col("shift")).alias("item_start")
    return overlaps.select("doc_id", "item_id", "start", "end", item_start)


def _with_spans(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds | None, name: str
) -> DataFrame:
    windows = _find_overlapping_windows(
        documents, benchmark, seeds or SpacedSeeds(), fold=True
    )
    span = F.struct("start", "end").alias("span")
    by_document = stored(windows.select(*DOCUMENT_KEY, span).distinct()).groupBy(
        *DOCUMENT_KEY
    )
    spans = by_document.agg(merge_spans(F.collect_set("span")).alias("spans"))
    empty_spans = F.array().cast(SPANS_TYPE)
    return with_document_results(
        documents,
        stored(spans),
        lambda result: {name: F.coalesce(result["spans"], empty_spans)},
    )


def mark_contaminated(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds | None = None
) -> DataFrame:
    """Flag benchmark contamination by adding `overlaps`, `n_overlaps` and `contaminated`.

    `overlaps` holds the spans covered by overlapping windows (zero-based word offsets, end
    exclusive), merged where they overlap or are adjacent. Null texts and texts without words have
    no overlaps, and long texts are searched in full. IDs may be null. Duplicate documents are each
    flagged, and text shared by several items counts once. Existing columns with these three names
    are overwritten; all others are passed through. With an empty benchmark no rows are flagged,
    and empty `documents` gives an empty result.
    """
    num_overlaps = F.size("overlaps").cast("long")
    with_overlaps = _with_spans(documents, benchmark, seeds, "overlaps")
    return with_overlaps.withColumns(
        {"n_overlaps": num_overlaps, "contaminated": num_overlaps > 0}
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds | None = None
) -> DataFrame:
    """Drop the rows that `mark_contaminated` would flag, leaving the columns unchanged."""
    spans_col = temp_column_name()
    return (
        _with_spans(documents, benchmark, seeds, spans_col)
        .filter(F.size(spans_col) == 0)
        .drop(spans_col)
    )
