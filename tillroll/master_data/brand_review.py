"""Apply reviewer decisions on queued brand texts to the curated brand tables.

A decision marks an `input_brand` as an 'alias' of a `master_brand`, a 'new_brand', or a non-brand
to 'ignore'. Each review publishes the four tables and their index atomically as one edition. The
curated inputs are never modified. Each table consists of the current input rows plus the rows
added by reviews, so later manual edits still take effect.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numbers import or_zero
from tillroll.functions.text import lower_and_strip, is_non_empty, trim_columns
from tillroll.master_data import brand_index, brand_matching
from tillroll.master_data.brand_matching import ALIAS_KEY
from tillroll.session import run_concurrently
from tillroll.sources.schemas import TABLES
from tillroll.sources.tables import Sources
from tillroll.storage.editions import Edition, Editions, compute_fingerprints
from tillroll.storage.scratch import as_table
from tillroll.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

ALIAS = "alias"
NEW_BRAND = "new_brand"
IGNORE = "ignore"
DECISION_COLUMNS = ["input_brand", "decision", "master_brand"]
# The tables that a review appends to, and their key columns.
TABLE_KEYS = {
    "brand_master": ["master_brand"],
    "brand_aliases": ALIAS_KEY,
    "brand_categories": ["master_brand", "granular_category"],
    "brand_ignore": ["ignored_brand"],
}
ADDED_BY_REVIEW = "added_by_review"
INDEX = "brand_index"
REJECTED = "rejected_decisions"


def review_editions(warehouse: Warehouse) -> Editions:
    """Return the warehouse's store of brand table editions published by reviews."""
    return Editions(warehouse.spark, warehouse.path("brand_review"))


def read_decisions(spark: SparkSession, path: str | None) -> DataFrame:
    """Read decisions from CSV files with the header `input_brand,decision,master_brand`.

    Returns an empty DataFrame if `path` is None.
    """
    schema = ", ".join(f"{name} string" for name in DECISION_COLUMNS)
    if path is None:
        return spark.createDataFrame([], schema)
    strict_options = {"enforceSchema": False, "mode": "FAILFAST"}
    return spark.read.csv(
        path, schema, header=True, escape='"', multiLine=True, **strict_options
    )


def with_reviews(sources: Sources, edition: Edition | None) -> Sources:
    """Return the sources extended with the rows added by reviews up to this edition."""
    if edition is None:
        return sources
    review_rows = {
        name: edition.outputs.read(name).filter(ADDED_BY_REVIEW) for name in TABLE_KEYS
    }
    return sources.replacing(
        {
            name: _append_review_rows(sources, name, review_rows[name])
            for name in TABLE_KEYS
        }
    )


def filter_unreviewed(texts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Exclude rows whose `input_brand` was added as an alias by a review."""
    if ADDED_BY_REVIEW not in aliases.columns:
        return texts
    reviewed_aliases = aliases.filter(ADDED_BY_REVIEW).select("alias_string")
    return texts.join(
        reviewed_aliases,
        lower_and_strip("input_brand") == lower_and_strip("alias_string"),
        "left_anti",
    )


def _append_review_rows(
    sources: Sources, name: str, review_rows: DataFrame
) -> DataFrame:
    table = sources[name] if name in TABLES else sources.lookup(name)
    new_rows = review_rows.join(table, TABLE_KEYS[name], "left_anti").withColumn(
        ADDED_BY_REVIEW, F.lit(True)
    )
    return table.unionByName(new_rows, allowMissingColumns=True).fillna(
        False, ADDED_BY_REVIEW
    )


def _judged(decisions: DataFrame, brand_master: DataFrame) -> DataFrame:
    """Validate decisions, adding a `problem` column with the rejection reason, if any."""
    decision = F.col("decision")
    decision_counts = decisions.groupBy("input_brand").count()
    rejection_reason = (
        F.when(~is_non_empty("input_brand"), "no_text")
        .when(
            decision.isNull() | ~decision.isin(ALIAS, NEW_BRAND, IGNORE),
            "unknown_decision",
        )
        .when(F.col("count") > 1, "contradicted")
    )
    validated = decisions.join(decision_counts, "input_brand", "left").withColumn(
        "problem", rejection_reason
    )
    new_brands = validated.filter(F.isnull("problem") & (decision == NEW_BRAND)).select(
        "input_brand"
    )
    brands = brand_master.select("master_brand").union(new_brands).distinct()
    is_orphan = (decision == ALIAS) & F.isnull("is_known")
    return validated.join(
        brands.withColumn("is_known", F.lit(True)), "master_brand", "left"
    ).select(
        *DECISION_COLUMNS,
        F.coalesce("problem", F.when(is_orphan, "unknown_brand")).alias("problem"),
    )


def _build_review_rows(accepted: DataFrame, sources: Sources) -> dict[str, DataFrame]:
    """Build the rows that the accepted decisions add to each table."""
    decision = F.col("decision")
    input_brand = F.col("input_brand")
    vectors = brand_matching.get_query_vectors(
        accepted.filter(decision != IGNORE), sources["brand_vectors"]
    )
    encoded = as_table(accepted.join(vectors, "input_brand", "left"))
    new_brands = encoded.filter(decision == NEW_BRAND).select(
        input_brand.alias("master_brand"),
        F.lit(False).alias("is_private_label"),
        F.lower(input_brand).alias("embedding_string"),
        "embedding",
    )
    aliases = (
        encoded.filter(decision == ALIAS)
        .groupBy("master_brand", F.lower(input_brand).alias("alias_string"))
        .agg(F.min("embedding").alias("embedding"))
    )
    brand_categories = (
        sources["raw_transactions"]
        .select(
            F.col("normalized_brand").alias("master_brand"),
            *trim_columns("granular_category"),
        )
        .distinct()
        .join(new_brands, "master_brand", "left_semi")
        .join(sources["category_hierarchy"], "granular_category", "left_semi")
    )
    return {
        "brand_master": new_brands,
        "brand_aliases": aliases,
        "brand_categories": brand_categories,
        "brand_ignore": accepted.filter(decision == IGNORE).select(
            input_brand.alias("ignored_brand")
        ),
    }


@dataclass(frozen=True)
class ReviewResult:
    """The `accepted` decisions, the sources `before` them and the published sources `after`."""

    accepted: DataFrame
    before: Sources
    after: Sources
    index: DataFrame


def apply_decisions(
    decisions: DataFrame, sources: Sources, warehouse: Warehouse
) -> ReviewResult:
    """Apply the decisions and publish the brand tables with a rebuilt index.

    Aliases are stored in lowercase. A new brand keeps its spelling, has no owner yet and is listed
    under the known categories of its lines. Both use the input text's embedding. Nothing is
    deleted, and rerunning the latest review is idempotent. Decisions that are malformed, conflict
    with each other or reference an unknown brand are written to `rejected_decisions`.
    """
    spark = warehouse.spark
    editions = review_editions(warehouse)
    draft = editions.draft()
    alias_target = F.when(F.col("decision") == ALIAS, F.col("master_brand")).alias(
        "master_brand"
    )
    decisions = as_table(
        decisions.select("input_brand", "decision", alias_target).distinct()
    )
    fingerprints = compute_fingerprints({"decisions": decisions})
    other_editions = (
        edition
        for edition in editions.newest_first()
        if edition.facts["decisions"] != fingerprints["decisions"]
    )
    before = with_reviews(sources, next(other_editions, None))

    validated = as_table(_judged(decisions, before["brand_master"]))
    if not draft.outputs.replace(
        REJECTED, validated.dropna(subset="problem")
    ).isEmpty():
        logger.warning(
            "some decisions were not applied; see %s", draft.outputs.path(REJECTED)
        )
    accepted = validated.filter(F.isnull("problem")).drop("problem")
    review_rows = _build_review_rows(accepted, sources)

    def write_table(name: str) -> DataFrame:
        return draft.outputs.replace(
            name, _append_review_rows(before, name, review_rows[name])
        )

    tables = dict(
        zip(TABLE_KEYS, run_concurrently(spark, write_table, TABLE_KEYS), strict=True)
    )
    entries = brand_index.entries(tables["brand_master"], tables["brand_aliases"])
    draft.outputs.replace(INDEX, entries)
    published = editions.publish(
        draft, fingerprints | compute_fingerprints(tables)
    ).outputs
    after = sources.replacing(
        {name: published.read(name, tables[name].schema) for name in TABLE_KEYS}
    )
    return ReviewResult(accepted, before, after, published.read(INDEX, entries.schema))


def summarise_review_changes(
    review: ReviewResult, resolved_before: DataFrame, resolved_after: DataFrame
) -> DataFrame:
    """Return each brand text's decision, old and new brand, and the new brand's category count."""
    category_counts = review.after.lookup("brand_categories").groupBy("master_brand")
    category_counts = category_counts.agg(
        F.count_distinct("granular_category").alias("listed_categories")
    )
    previous = resolved_before.select(
        "input_brand", F.col("master_brand").alias("previous_brand")
    )
    return (
        resolved_after.join(previous, "input_brand")
        .join(review.accepted.select("input_brand", "decision"), "input_brand", "left")
        .join(category_counts, "master_brand", "left")
        .select(
            "input_brand",
            "decision",
            "previous_brand",
            "master_brand",
            "resolved_by",
            "line_count",
            or_zero("listed_categories").alias("listed_categories"),
        )
    )
