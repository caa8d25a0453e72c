"""Match unknown brand texts against the brand index, apply the matches and propose aliases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import null_to_false
from tillroll.functions.text import lower_and_strip, or_empty
from tillroll.functions.vectors import invalid_vector_reason
from tillroll.master_data.brand_index import ENTRY_KEY
from tillroll.models.dimensions import ownership_columns
from tillroll.operators.hashed_vectors import find_approximate_nearest_neighbor
from tillroll.operators.nearest_vectors import find_nearest_neighbors
from tillroll.operators.ranking import first_per_group

# Minimum cosine similarity for accepting a match without review.
CONFIDENCE_THRESHOLD = 0.95
CANDIDATES_SHOWN = 3
ALIAS_KEY = ["master_brand", "alias_string"]


def _is_confident(threshold: float) -> Column:
    return null_to_false(F.col("similarity") >= threshold).alias("is_confident")


def get_query_vectors(texts: DataFrame, brand_vectors: DataFrame) -> DataFrame:
    """Return each `input_brand` in `texts` with its `embedding`, if it has a valid one."""
    return (
        brand_vectors.select(F.col("brand_text").alias("input_brand"), "embedding")
        .filter(invalid_vector_reason("embedding").isNull())
        .join(texts, "input_brand", "left_semi")
        .dropDuplicates(["input_brand"])
    )


def candidates(
    texts: DataFrame,
    brand_vectors: DataFrame,
    index: DataFrame,
    count: int = CANDIDATES_SHOWN,
) -> DataFrame:
    """Return the `count` nearest index entries per text, with no similarity threshold."""
    index_vectors = index.select(*ENTRY_KEY, "embedding")
    neighbors = find_nearest_neighbors(
        get_query_vectors(texts, brand_vectors),
        index_vectors,
        "input_brand",
        ENTRY_KEY,
        count,
    )
    return neighbors.select("input_brand", "rank_no", *ENTRY_KEY, "similarity")


def nearest_brands(
    texts: DataFrame, brand_vectors: DataFrame, index: DataFrame, count: int
) -> DataFrame:
    """Return each text's `count` nearest brands, ranked by best entry, with every `entry_text`."""
    query_vectors = get_query_vectors(texts, brand_vectors)
    index_vectors = index.select(*ENTRY_KEY, "embedding")
    neighbors = find_nearest_neighbors(
        query_vectors,
        index_vectors,
        "input_brand",
        ENTRY_KEY,
        count,
        one_per="master_brand",
    )
    brands = neighbors.select("input_brand", "rank_no", "master_brand", "similarity")
    return brands.join(index.select("master_brand", "entry_text"), "master_brand")


def best_matches(
    texts: DataFrame,
    brand_vectors: DataFrame,
    index: DataFrame,
    threshold: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Match each text to its nearest brand, keeping texts without a valid embedding as unmatched.

    Confidence is based on the exact cosine similarity, not the rounded output value.
    """
    neighbors = find_nearest_neighbors(
        get_query_vectors(texts, brand_vectors), index, "input_brand", ENTRY_KEY, 1
    )
    return texts.join(neighbors, "input_brand", "left").select(
        "input_brand",
        or_empty("master_brand").alias("matched_brand"),
        F.coalesce(F.round("similarity", 4), F.lit(0.0)).alias("similarity"),
        _is_confident(threshold),
        *ownership_columns(),
    )


def approximate_matches(
    texts: DataFrame,
    brand_vectors: DataFrame,
    index: DataFrame,
    threshold: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Find each text's approximate nearest entry by hashing, with their exact cosine similarity.

    Texts without a valid embedding are excluded.
    """
    index_vectors = index.select(*ENTRY_KEY, "embedding")
    neighbors = find_approximate_nearest_neighbor(
        get_query_vectors(texts, brand_vectors), index_vectors, ENTRY_KEY
    )
    return neighbors.select(
        "input_brand", *ENTRY_KEY, "similarity", _is_confident(threshold)
    )


def resolve_by_spelling(
    texts: DataFrame,
    brand_master: DataFrame,
    aliases: DataFrame,
    ignore_list: DataFrame | None,
) -> DataFrame:
    """Add `master_brand` and `resolved_by` where `input_brand` matches a curated list.

    An exact master brand match takes precedence, followed by normalized matches against the
    ignore list, the master brands and their aliases, in that order. If one list yields several
    brands, the first in sort order is used.
    """
    brands = brand_master.select("master_brand")

    def build_rules(
        df: DataFrame, text_column: str, precedence: int, rule_name: str
    ) -> DataFrame:
        return df.select(
            lower_and_strip(text_column),
            F.lit(precedence),
            F.lit(rule_name),
            "master_brand",
        ).toDF("folded", "precedence", "rule", "ruled_brand")

    rules = build_rules(brands, "master_brand", 2, "name").union(
        build_rules(
            aliases.join(brands, "master_brand", "left_semi"),
            "alias_string",
            3,
            "alias",
        )
    )
    if ignore_list is not None:
        ignored = ignore_list.withColumn("master_brand", F.lit(None).cast("string"))
        rules = rules.union(build_rules(ignored, "ignored_brand", 1, "ignored"))
    rules = first_per_group(rules, ["folded"], ["precedence", "ruled_brand"])

    input_brand = F.col("input_brand")
    exact_brand = F.col("exact_brand")
    return (
        texts.join(brands.toDF("exact_brand"), input_brand == exact_brand, "left")
        .join(rules, lower_and_strip(input_brand) == F.col("folded"), "left")
        .select(
            *texts.columns,
            F.coalesce(exact_brand, "ruled_brand").alias("master_brand"),
            F.when(exact_brand.isNotNull(), "exact")
            .otherwise(F.col("rule"))
            .alias("resolved_by"),
        )
    )


def resolve_by_vector(
    spelling_results: DataFrame, brand_vectors: DataFrame, index: DataFrame
) -> DataFrame:
    """Resolve texts `resolve_by_spelling` missed by confident match, or mark them 'unresolved'."""
    unresolved_texts = spelling_results.filter(F.col("resolved_by").isNull()).select(
        "input_brand"
    )
    confident_matches = (
        candidates(unresolved_texts, brand_vectors, index, count=1)
        .filter(F.col("similarity") >= CONFIDENCE_THRESHOLD)
        .select("input_brand", F.col("master_brand").alias("matched_brand"))
    )
    fallback = F.when(F.col("matched_brand").isNull(), "unresolved").otherwise("vector")
    return spelling_results.join(confident_matches, "input_brand", "left").select(
        "input_brand",
        F.coalesce("master_brand", "matched_brand").alias("master_brand"),
        F.coalesce("resolved_by", fallback).alias("resolved_by"),
        "line_count",
    )


def with_master_brands(lines: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Set each line's `normalized_brand` to the master brand of its raw `input_brand`.

    The brand is set to null for ignored texts and left unchanged for unresolved ones.
    """
    resolved = resolutions.filter(F.col("resolved_by") != "unresolved")
    brand = F.when(F.isnull("resolved_by"), F.col("normalized_brand"))
    return (
        lines.join(resolved, "input_brand", "left")
        .withColumn("normalized_brand", brand.otherwise(F.col("master_brand")))
        .select(*lines.columns)
    )


def manual_aliases(aliases: DataFrame) -> DataFrame:
    """Return the non-null, deduplicated manual aliases in the stored alias table's schema."""
    pairs = aliases.select(*ALIAS_KEY).dropna().distinct()
    return pairs.withColumns(
        {"origin": F.lit("manual"), "line_count": F.lit(0).cast("bigint")}
    )


def proposed_aliases(line_counts: DataFrame, matches: DataFrame) -> DataFrame:
    """Propose aliases from confident matches, with the number of lines supporting each."""
    return (
        line_counts.join(matches.filter("is_confident"), "input_brand")
        .withColumn("alias_string", F.trim(F.lower("input_brand")))
        .filter(F.col("alias_string") != F.lower("matched_brand"))
        .groupBy(F.col("matched_brand").alias("master_brand"), "alias_string")
        .agg(F.sum("line_count").alias("line_count"))
    )


def build_alias_upserts(proposals: DataFrame, existing_aliases: DataFrame) -> DataFrame:
    """Convert proposals to upsert rows. Existing aliases keep their origin; new ones get 'auto'."""
    return proposals.join(
        existing_aliases.select(*ALIAS_KEY, "origin"), ALIAS_KEY, "left"
    ).select(
        *ALIAS_KEY, F.coalesce("origin", F.lit("auto")).alias("origin"), "line_count"
    )
