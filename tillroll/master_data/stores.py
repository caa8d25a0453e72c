"""Store master data: classify store names and match branches to map locations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import lower_and_strip, is_non_empty, or_empty, strip
from tillroll.operators.nearest_places import COORDINATE_COLUMNS, find_nearest_place
from tillroll.operators.ranking import first_per_group
from tillroll.operators.text_overlap import overlap_join
from tillroll.storage.scratch import checkpoint, checkpoint_all

UNKNOWN = "Unknown"
# Minimum overlap ratio for a branch text to match a location's city, branch or street.
MIN_MATCH_SCORE = 0.75
ADDRESS_COLUMNS = ["city", "postcode", "province", "street"]


def starting_lookup(raw_receipts: DataFrame, store_lookup: DataFrame) -> DataFrame:
    """Classify the distinct store names on receipts, flagging unknown chains for review."""
    store_names = (
        raw_receipts.select("store_name").filter(is_non_empty("store_name")).distinct()
    )
    is_unknown = F.col("is_known").isNull()

    def or_default(column: str, default: str | bool) -> Column:
        return F.when(is_unknown, default).otherwise(F.col(column)).alias(column)

    known_chains = store_lookup.withColumn("is_known", F.lit(True))
    return store_names.join(known_chains, "store_name", "left").select(
        "store_name",
        or_default("retailer_group", UNKNOWN),
        or_default("store_type", UNKNOWN),
        or_default("is_discounter", False),
        is_unknown.alias("needs_review"),
    )


def branch_join_keys() -> list[Column]:
    """Return the `store_name` and `store_branch` keys that join a raw receipt to its location."""
    return [F.col("store_name"), or_empty("store_branch").alias("store_branch")]


def locate_branches(
    raw_receipts: DataFrame,
    map_locations: DataFrame,
    min_score: float = MIN_MATCH_SCORE,
) -> DataFrame:
    """Fuzzy-match each store and branch text on receipts to a location of the same chain.

    The branch text is compared with a location's city, branch name, street, and city plus street.
    Ties are broken by the lowest id. Unmatched branches are kept with a score of 0.
    """
    branches = (
        raw_receipts.filter(is_non_empty("store_name"))
        .select(*branch_join_keys())
        .distinct()
    )
    branches = branches.withColumns(
        {"chain": F.upper("store_name"), "printed": lower_and_strip("store_branch")}
    )

    location_cols = ["osm_id", "osm_type", "lat", "lng", *ADDRESS_COLUMNS]
    tie_breakers = [F.asc_nulls_last(name) for name in location_cols]
    labels = F.array("city", "branch", "street", F.concat_ws(" ", "city", "street"))
    candidates = (
        map_locations.filter(F.col("lat").isNotNull())
        .withColumn("label", F.explode(labels))
        .filter(strip("label") != "")
        .select(
            F.upper("store_name").alias("chain"),
            F.lower("label").alias("label"),
            *location_cols,
        )
    )
    # Locations that share a label (e.g. a city) score the same, so deduplicate before matching.
    candidates = first_per_group(candidates, ["chain", "label"], tie_breakers)
    branches, candidates = checkpoint_all(branches, candidates)

    # Exact matches already have the highest score, so only the rest need fuzzy matching.
    exact_matches = candidates.select(
        "chain", F.col("label").alias("printed"), "label", F.lit(1.0)
    )
    unmatched = branches.join(exact_matches, ["chain", "printed"], "left_anti")
    fuzzy_matches = overlap_join(
        unmatched, candidates, "chain", "printed", "label", min_score
    )
    best_matches = first_per_group(
        fuzzy_matches.union(exact_matches).join(candidates, ["chain", "label"]),
        ["chain", "printed"],
        [F.desc("ratio"), *tie_breakers],
    )
    return branches.join(best_matches, ["chain", "printed"], "left").select(
        "store_name",
        "store_branch",
        "osm_id",
        "lat",
        "lng",
        *[or_empty(name).alias(name) for name in ADDRESS_COLUMNS],
        F.coalesce(F.bround("ratio", 3), F.lit(0.0)).alias("match_score"),
    )


def fill_provinces(locations: DataFrame) -> DataFrame:
    """Fill each missing province from the nearest location that has one."""
    locations = checkpoint(
        locations.select(
            "osm_id", "osm_type", "store_name", "province", *COORDINATE_COLUMNS
        )
    )
    has_province = is_non_empty("province")
    nearest = find_nearest_place(
        locations.filter(~has_province), locations.filter(has_province), "province"
    )
    nearest = nearest.withColumnRenamed("province", "nearest_province")
    source = F.when(has_province, "tag").when(
        F.col("nearest_province").isNotNull(), "nearest"
    )
    return locations.join(nearest, COORDINATE_COLUMNS, "left").select(
        "osm_id",
        "osm_type",
        "store_name",
        F.when(has_province, F.col("province"))
        .otherwise(or_empty("nearest_province"))
        .alias("province"),
        source.otherwise("none").alias("province_source"),
        F.when(~has_province, F.col("distance_km")).alias("distance_km"),
    )
