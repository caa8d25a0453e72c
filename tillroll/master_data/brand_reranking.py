"""Rerank a brand text's nearest candidates using additional signals from receipts.

A text model only captures spelling and handles abbreviations poorly. However, a misread brand is
still purchased in the true brand's categories, and a private label only in its owner's stores.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import or_zero, ratio
from tillroll.functions.text import (
    is_non_empty,
    normalize_alphanumeric,
    normalize_words,
    edit_similarity,
)
from tillroll.models.facts import with_store
from tillroll.storage.scratch import checkpoint

# Weight of each signal, scored from 0 to 1, in a candidate's total score.
WEIGHTS = {
    "similarity": 0.40,
    "spelling_score": 0.45,
    "category_score": 0.10,
    "ownership_score": 0.05,
}
NEUTRAL_SCORE = 0.5
# A name that is truncated, missing its vowels or followed by extra words counts as a near match.
VARIANT_SCORE = 0.9
MIN_VARIANT_LENGTH = 3

PAIR_KEY = ["input_brand", "master_brand"]


def _spelling_score(text_column: str, name_column: str) -> Column:
    input_text = normalize_alphanumeric(text_column)
    brand_name = normalize_alphanumeric(name_column)
    is_abbreviated = brand_name.startswith(input_text) | (
        input_text == F.translate(brand_name, "aeiou", "")
    )
    has_extra_words = normalize_words(text_column).startswith(
        F.concat(normalize_words(name_column), F.lit(" "))
    )
    is_variant = (is_abbreviated | has_extra_words) & (
        F.length(input_text) >= MIN_VARIANT_LENGTH
    )
    return F.greatest(
        edit_similarity(input_text, brand_name), F.when(is_variant, VARIANT_SCORE)
    )


def _share_of_lines(
    pairs: DataFrame,
    line_counts: DataFrame,
    expected: DataFrame,
    attribute: str,
    output_column: str,
) -> DataFrame:
    """Compute, per pair, the share of the text's lines with an `attribute` expected for the brand.

    Pairs are omitted if the text's attribute is always null or the brand has no expected values.
    """
    non_null_counts = line_counts.dropna(subset=attribute)
    observed = non_null_counts.groupBy("input_brand", attribute).agg(
        F.sum("lines").alias("lines")
    )
    totals = observed.groupBy("input_brand").agg(F.sum("lines").alias("all_lines"))
    return (
        pairs.join(
            expected.select("master_brand", attribute).dropna().distinct(),
            "master_brand",
        )
        .join(observed, ["input_brand", attribute], "left")
        .groupBy(*PAIR_KEY)
        .agg(or_zero(F.sum("lines")).alias("fitting_lines"))
        .join(totals, "input_brand")
        .select(*PAIR_KEY, ratio("fitting_lines", "all_lines").alias(output_column))
    )


def rerank(
    candidates: DataFrame,
    raw_lines: DataFrame,
    brand_master: DataFrame,
    brand_categories: DataFrame,
    stores: DataFrame,
) -> DataFrame:
    """Return one row per text and candidate brand with its signals, `score` and new `rank_no`.

    A brand with multiple spellings is scored on its best match. `vector_rank` is its rank before
    reranking.
    """
    spelling_score = F.greatest(
        _spelling_score("input_brand", "entry_text"),
        _spelling_score("input_brand", "master_brand"),
    )
    candidate_brands = checkpoint(
        candidates.groupBy(*PAIR_KEY).agg(
            F.min("rank_no").alias("vector_rank"),
            F.max("similarity").alias("similarity"),
            F.max(spelling_score).alias("spelling_score"),
        )
    )
    pairs = candidate_brands.select(*PAIR_KEY)
    line_counts = raw_lines.groupBy(
        F.col("normalized_brand").alias("input_brand"),
        F.trim("granular_category").alias("granular_category"),
        F.trim("store_name").alias("store_name"),
    ).agg(F.count("*").alias("lines"))
    line_counts = checkpoint(with_store(line_counts, stores))
    # The curated list is incomplete, so also use the categories of correctly spelled purchases.
    expected_categories = brand_categories.select(
        "master_brand", "granular_category"
    ).union(line_counts.select("input_brand", "granular_category"))
    owners = brand_master.filter(is_non_empty("retailer_owner")).withColumnRenamed(
        "retailer_owner", "retailer_group"
    )

    category_scores = _share_of_lines(
        pairs, line_counts, expected_categories, "granular_category", "category_score"
    )
    ownership_scores = _share_of_lines(
        pairs, line_counts, owners, "retailer_group", "ownership_score"
    )
    scored = (
        candidate_brands.join(category_scores, PAIR_KEY, "left")
        .join(ownership_scores, PAIR_KEY, "left")
        .fillna(NEUTRAL_SCORE, ["category_score", "ownership_score"])
        .withColumn(
            "score", sum(weight * F.col(name) for name, weight in WEIGHTS.items())
        )
    )
    sort_order = [F.round("score", 9).desc(), "vector_rank"]
    rank = F.row_number().over(Window.partitionBy("input_brand").orderBy(*sort_order))
    return scored.withColumn("rank_no", rank).select(
        "input_brand", "rank_no", "master_brand", "score", "vector_rank", *WEIGHTS
    )
