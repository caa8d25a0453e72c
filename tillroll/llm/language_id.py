"""Language identification by word frequencies, backing off to character n-grams.

A known word is scored by its log frequency in each language. An out-of-vocabulary word gets the
mean score of its known n-grams, at the longest length with a match (Jauhiainen et al., 2016).

The model stores every word and n-gram seen in training. The most common words are broadcast and
aggregated map-side, so only rare words are shuffled to join with the rest of the vocabulary.
Scores are integers, so the result does not depend on which join a word goes through.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import or_zero
from tillroll.llm.steps import (
    DOCUMENT_KEY,
    document_key,
    stored,
    temp_column_name,
    with_document_results,
)
from tillroll.llm.words import letter_words
from tillroll.operators.joins import prevent_broadcast, spread

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
# Frequency assumed for terms unseen in a language, capped at a tenth of the rarest term's.
UNSEEN_FREQUENCY = 1e-7
# Fixed-point scale factor for storing log scores as integers.
SCORE_SCALE = 1_000
# Longer words always use the shuffle join, which bounds the broadcast size in bytes.
MAX_BROADCAST_WORD_LENGTH = 32


@dataclass(frozen=True)
class LanguageModel:
    """Lookup tables with the `count` and `scores` of every `word` and every `gram`.

    `scores` holds one log frequency per language, relative to an unseen term, then `SCORE_SCALE`,
    which counts the term as evidence. At most `broadcast_scores` score values are broadcast.
    """

    languages: list[str]
    words: DataFrame
    grams: DataFrame
    broadcast_scores: int = 1_500_000

    @property
    def totals(self) -> list[str]:
        """Column names for the element-wise sums of `scores`."""
        return [f"total_{i}" for i in range(len(self.languages) + 1)]

    def is_common(self) -> Column:
        """Return a predicate matching the most frequent words that fit the broadcast limit."""
        bucket = F.when(
            F.length("word") <= MAX_BROADCAST_WORD_LENGTH, F.floor(8 * F.log2("count"))
        )
        bucket_sizes = (
            self.words.groupBy(bucket.alias("band")).count().dropna().collect()
        )
        capacity = self.broadcast_scores // len(self.totals)
        is_common = F.lit(False)
        for bucket_id, size in sorted(bucket_sizes, reverse=True):
            if (capacity := capacity - size) >= 0:
                is_common = F.coalesce(bucket >= bucket_id, F.lit(False))
        return is_common


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _char_ngrams(lengths: range) -> Column:
    """Return the character n-grams of `word` for each length, space-padding it when n >= 2."""
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    texts = {length: padded if length > 1 else F.col("word") for length in lengths}
    return F.concat(
        *[F.regexp_extract_all(texts[n], F.lit(f"(?=(.{{{n}}}))")) for n in lengths]
    )


def _counts_to_scores(
    counts: DataFrame, term_col: str, group_key: Column, lang_indices: range
) -> DataFrame:
    """Convert each term's per-language `counts` to `scores`, normalized within `group_key`."""
    sums = F.array(*[or_zero(F.sum(F.get("counts", i))) for i in lang_indices])
    totals = dict(counts.groupBy(group_key).agg(sums).collect())
    unseen_frequency = min(
        [
            UNSEEN_FREQUENCY,
            *(0.1 / max(group_totals) for group_totals in totals.values()),
        ]
    )
    denominators = F.lit(None).cast("array<long>")
    for group, group_totals in totals.items():
        denominators = F.when(group_key == group, F.lit(group_totals)).otherwise(
            denominators
        )

    def compute_score(lang_index: int) -> Column:
        frequency = F.try_divide(
            F.get("counts", lang_index), F.get(denominators, lang_index)
        )
        return or_zero(
            F.rint(SCORE_SCALE * F.log(frequency / unseen_frequency)).cast("int")
        )

    scores = F.array(*map(compute_score, lang_indices), F.lit(SCORE_SCALE))
    return counts.select(term_col, "count", scores.alias("scores"))


def fit_languages(documents: DataFrame) -> LanguageModel:
    """Fit a model on the full `text` of every document with a non-null `lang`.

    All words and n-grams are kept, however rare or long. Rows are not deduplicated. A language is
    included if one of its texts contains a letter; if no text does, the model has no languages.
    """
    labelled = documents.filter(F.isnotnull("lang") & _has_letter())
    languages = sorted(lang for (lang,) in labelled.select("lang").distinct().collect())
    lang_indices = range(len(languages))

    def aggregate_counts(
        df: DataFrame, term_col: str, lang_counts: list[Column]
    ) -> DataFrame:
        counts = F.array(*map(F.sum, lang_counts)).cast("array<long>").alias("counts")
        return stored(df.groupBy(term_col).agg(F.sum("count").alias("count"), counts))

    lang_words = labelled.select("lang", F.explode(letter_words("text")).alias("word"))
    lang_words = spread(lang_words.groupBy("lang", "word").count(), "word")
    word_counts = aggregate_counts(
        lang_words,
        "word",
        [F.when(F.col("lang") == lang, F.col("count")) for lang in languages],
    )
    word_ngrams = word_counts.withColumn(
        "gram", F.explode(_char_ngrams(range(1, MAX_NGRAM_LENGTH + 1)))
    )
    ngram_counts = aggregate_counts(
        word_ngrams, "gram", [F.get("counts", i) for i in lang_indices]
    )
    return LanguageModel(
        languages,
        _counts_to_scores(word_counts, "word", F.lit("any"), lang_indices),
        _counts_to_scores(ngram_counts, "gram", F.length("gram"), lang_indices),
    )


def _score_with_backoff(
    words: DataFrame, model: LanguageModel, lengths: range
) -> DataFrame:
    """Average the `scores` of each word's longest known n-grams, omitting words with no match."""
    sums = [F.sum(F.get("scores", i)) for i in range(len(model.totals))]
    means = F.array(*[F.call_function("div", total, F.count("*")) for total in sums])
    return (
        words.select(F.xxhash64("word").alias("key"), "word")
        .select("key", F.explode(_char_ngrams(lengths)).alias("gram"))
        .join(model.grams, "gram")
        .groupBy("key", F.length("gram").alias("length"))
        .agg(means.alias("scores"))
        .groupBy("key")
        .agg(F.max_by("scores", "length").alias("scores"))
    )


def _accumulate_word_scores(
    partials: DataFrame, scores: DataFrame, model: LanguageModel
) -> DataFrame:
    """Join `scores` on the word hash `key` and sum matches into one null-word row per document."""
    # Null-word rows have no match, so use the document as their join key to avoid skew.
    join_key = F.when(F.isnull("word"), F.col("document")).otherwise(F.xxhash64("word"))
    totals = [
        F.sum(F.col(total_col) + F.col("n") * or_zero(F.get("scores", i))).alias(
            total_col
        )
        for i, total_col in enumerate(model.totals)
    ]
    return (
        partials.withColumn("key", join_key)
        .join(scores, "key", "left")
        .groupBy("document", F.when(F.isnull("scores"), F.col("word")).alias("word"))
        .agg(F.sum("n").alias("n"), *totals)
    )


def _sum_document_scores(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the word count `n` and score totals per `document`, summed over all its rows."""
    texts = documents.select(F.xxhash64(*document_key()).alias("document"), "text")
    partials = texts.select("document", F.explode(letter_words("text")).alias("word"))
    partials = partials.withColumns(
        {"n": F.lit(1), **dict.fromkeys(model.totals, F.lit(0))}
    )
    is_common = model.is_common()
    lookup_cols = [F.xxhash64("word").alias("key"), "scores"]
    partials = _accumulate_word_scores(
        partials, F.broadcast(model.words.filter(is_common).select(*lookup_cols)), model
    )
    rare_word_scores = prevent_broadcast(
        model.words.filter(~is_common).select(*lookup_cols)
    )
    partials = stored(_accumulate_word_scores(partials, rare_word_scores, model))

    # Nearly every word matches a maximum-length n-gram, so back off only for the unmatched ones.
    unknown_words = partials.select("word").dropna().distinct()
    longest_ngram_scores = stored(
        _score_with_backoff(
            unknown_words, model, range(MAX_NGRAM_LENGTH, MAX_NGRAM_LENGTH + 1)
        )
    )
    unmatched_words = unknown_words.join(
        longest_ngram_scores, F.xxhash64("word") == F.col("key"), "left_anti"
    )
    ngram_scores = longest_ngram_scores.union(
        _score_with_backoff(unmatched_words, model, range(1, MAX_NGRAM_LENGTH))
    )
    sums = [F.sum(name).alias(name) for name in ("n", *model.totals)]
    return (
        _accumulate_word_scores(partials, ngram_scores, model)
        .groupBy("document")
        .agg(*sums)
    )


def _predict_languages(
    documents: DataFrame, model: LanguageModel, *extra_aggs: Column
) -> DataFrame:
    """Return `lang_pred`, `score` and `extra_aggs` per `DOCUMENT_KEY`, for texts with any words."""
    *lang_totals, evidence = map(F.col, model.totals)
    best_total = F.array_max(F.array(*lang_totals))
    best_position = F.array_position(F.array(*lang_totals), best_total).cast("int")
    normalizer = sum(
        F.exp((total - best_total) / F.col("copies") / SCORE_SCALE)
        for total in lang_totals
    )
    unique_docs = documents.groupBy(*document_key()).agg(
        F.count("*").alias("copies"), *extra_aggs
    )
    scored_docs = unique_docs.join(
        _sum_document_scores(documents, model),
        F.xxhash64(*DOCUMENT_KEY) == F.col("document"),
    )
    return scored_docs.select(
        *unique_docs.columns,
        F.element_at(F.lit(model.languages), best_position).alias("lang_pred"),
        (evidence / F.col("n") / SCORE_SCALE / normalizer).alias("score"),
    )


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score`, predicted solely from the full `text`.

    The score, from 0 to 1, is the language's posterior probability times the fraction of words
    with a word or n-gram match. Ties go to the first language by name. Null texts and texts without
    letters get `und` and 0, as do all texts if the model has no languages. Each row is scored
    independently, regardless of its id or any duplicates. Other columns are preserved, but existing
    `lang_pred` and `score` columns are overwritten. Empty input produces an empty result.
    """
    defaults = {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
    if not model.languages:
        return documents.withColumns(defaults)
    key_col = temp_column_name()
    prediction_col = temp_column_name()
    predictions = stored(_predict_languages(documents, model))
    predictions = predictions.select(
        F.xxhash64(*DOCUMENT_KEY).alias(key_col),
        F.struct(*defaults).alias(prediction_col),
    )
    joined = documents.withColumn(key_col, F.xxhash64(*document_key())).join(
        predictions, key_col, "left"
    )
    columns = {
        name: F.coalesce(F.col(prediction_col)[name], defaults[name])
        for name in defaults
    }
    return joined.withColumns(columns).drop(key_col, prediction_col)


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows that contain a letter and have a `with_language` score of at least `min_score`.

    A null `lang` is filled with the prediction; other columns are unchanged. If the model has no
    languages, only texts without letters are dropped.
    """
    documents = documents.filter(_has_letter())
    score_col = temp_column_name()
    if not model.languages:
        return documents
    predictions = _predict_languages(
        documents, model, F.bool_or(F.isnull("lang")).alias("lacks_lang")
    )
    # Only documents that will be dropped or updated need to be shuffled for the prediction join.
    predictions = stored(
        predictions.filter(F.col("lacks_lang") | (F.col("score") < min_score))
    )

    def build_result_columns(prediction: Column) -> dict[str, Column]:
        return {
            "lang": F.coalesce("lang", prediction["lang_pred"]),
            score_col: prediction["score"],
        }

    scored_docs = with_document_results(documents, predictions, build_result_columns)
    return scored_docs.filter(
        F.isnull(score_col) | (F.col(score_col) >= min_score)
    ).drop(score_col)
