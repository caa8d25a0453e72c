"""Which category each product, and each brand, belongs in.

Receipts are categorised one line at a time, so one product can end up in several categories.
A lookup of confirmed products, grown from consistent sightings, overrides those guesses.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import null_to_false, or_zero
from tillroll.functions.text import is_non_empty
from tillroll.models.dimensions import ownership_columns
from tillroll.operators.ranking import first_per_group, top_per_group
from tillroll.storage.scratch import as_table, checkpoint

MIN_OBSERVATIONS_TO_CONFIRM = 3
LOOKUP_COLUMNS = ["normalized_name", "granular_category", "confirmed_by"]


def decided_products(product_categories: DataFrame) -> DataFrame:
    """The lookup as people keep it: the first complete line about each product."""
    complete = product_categories.dropna(
        subset=["normalized_name", "granular_category"]
    )
    return first_per_group(complete, ["normalized_name"], ["line_no"]).select(
        *LOOKUP_COLUMNS
    )


def _count_observations(staged_lines: DataFrame) -> DataFrame:
    return (
        staged_lines.filter(
            is_non_empty("normalized_name") & is_non_empty("granular_category")
        )
        .groupBy("normalized_name", "granular_category")
        .agg(F.count("*").alias("sightings"), F.min("receipt_id").alias("receipt_id"))
    )


def product_status(
    staged_lines: DataFrame,
    lookup: DataFrame,
    min_sightings: int = MIN_OBSERVATIONS_TO_CONFIRM,
) -> DataFrame:
    """Each product as 'known' to the lookup, in 'conflict', newly 'confirmed' or still 'new'."""
    sighted = (
        _count_observations(staged_lines)
        .groupBy("normalized_name")
        .agg(
            F.sum("sightings").alias("sighting_count"),
            F.count("*").alias("category_count"),
            F.min("granular_category").alias("sighted_category"),
        )
    )
    status = (
        F.when(F.col("granular_category").isNotNull(), "known")
        .when(F.col("category_count") > 1, "conflict")
        .when(F.col("sighting_count") >= min_sightings, "confirmed")
        .otherwise("new")
    )
    confirmed = status == "confirmed"
    return sighted.join(lookup, "normalized_name", "full").select(
        "normalized_name",
        status.alias("status"),
        F.when(confirmed, F.col("sighted_category"))
        .otherwise(F.col("granular_category"))
        .alias("granular_category"),
        F.when(confirmed, "auto")
        .otherwise(F.col("confirmed_by"))
        .alias("confirmed_by"),
        or_zero("sighting_count").alias("sighting_count"),
        or_zero("category_count").alias("category_count"),
    )


def build_updated_lookup(statuses: DataFrame) -> DataFrame:
    """The lookup after confirmation: the known products and the newly confirmed ones."""
    return statuses.filter(F.col("status").isin("known", "confirmed")).select(
        *LOOKUP_COLUMNS
    )


def find_conflicts(staged_lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Undecided products seen in several categories, with the two leading ones."""
    undecided = checkpoint(
        _count_observations(staged_lines).join(lookup, "normalized_name", "left_anti")
    )
    disputed = (
        undecided.groupBy("normalized_name")
        .agg(F.count("*").alias("category_count"))
        .filter(F.col("category_count") > 1)
    )
    most_seen = [F.desc("sightings"), "granular_category"]
    leaders = top_per_group(undecided, ["normalized_name"], most_seen, 2)

    def of_place(place: int, column: str) -> Column:
        return F.max(F.when(F.col("rank_no") == place, F.col(column)))

    return (
        leaders.join(disputed, "normalized_name")
        .groupBy("normalized_name")
        .agg(
            of_place(1, "granular_category").alias("category_1"),
            of_place(1, "sightings").alias("count_1"),
            of_place(2, "granular_category").alias("category_2"),
            of_place(2, "sightings").alias("count_2"),
            F.max("category_count").alias("category_count"),
            # The minority reading is the one worth checking against the paper.
            of_place(2, "receipt_id").alias("example_receipt_id"),
        )
    )


def apply_overrides(
    lines: DataFrame,
    lookup: DataFrame,
    dim_category: DataFrame,
    entry_source: Column | None = None,
) -> DataFrame:
    """Give each line its product's confirmed categories, if they exist in the hierarchy.

    Adds `extracted_category`, `category_source` and `is_changed` to show what happened. The source
    of a confirmed category is 'lookup', or else the `entry_source` of its row there.
    """
    confirmed = lookup.join(dim_category, "granular_category").select(
        "normalized_name",
        F.col("granular_category").alias("confirmed_category"),
        F.col("parent_category").alias("confirmed_parent"),
        (F.lit("lookup") if entry_source is None else entry_source).alias(
            "confirmed_source"
        ),
    )
    category = F.col("confirmed_category")
    # Stored entries have a known size, so the lines are not shuffled to meet a few of them.
    return (
        lines.join(as_table(confirmed), "normalized_name", "left")
        .withColumn("extracted_category", F.col("granular_category"))
        .withColumns(
            {
                "granular_category": F.coalesce(category, "extracted_category"),
                "parent_category": F.coalesce("confirmed_parent", "parent_category"),
                "category_source": F.coalesce("confirmed_source", F.lit("extracted")),
                "is_changed": null_to_false(category != F.col("extracted_category")),
            }
        )
        .drop("confirmed_category", "confirmed_parent", "confirmed_source")
    )


def brand_category_dimension(
    fact: DataFrame,
    listed_pairs: DataFrame,
    brand_master: DataFrame,
    dim_category: DataFrame,
) -> DataFrame:
    """The pairs of a master brand and a product category that are listed, bought or both."""
    pair = ["master_brand", "granular_category"]
    mentions = (
        listed_pairs.select(*pair, F.lit(True))
        .union(fact.select("brand_name", "granular_category", F.lit(False)))
        .toDF(*pair, "on_list")
    )
    return (
        mentions.groupBy(*pair)
        .agg(
            F.max("on_list").alias("is_listed"),
            F.count_if(~F.col("on_list")).alias("line_count"),
        )
        .join(brand_master.select("master_brand", *ownership_columns()), "master_brand")
        .join(dim_category, "granular_category")
        .select(
            *pair,
            # JSON keeps the two names apart whatever characters they contain.
            F.md5(F.to_json(F.array(*pair))).alias("brand_category_key"),
            "parent_category",
            "group_name",
            "manufacturer",
            "retailer_owner",
            "is_private_label",
            "is_listed",
            "line_count",
        )
    )
