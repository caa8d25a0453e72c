"""Parse the map service's landed JSON responses (one per map tile) into one row per store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import json
from tillroll.functions.text import or_empty
from tillroll.sources.landed_json import get_file_columns

ELEMENT_SCHEMA = """
    struct<
        type: string,
        id: bigint,
        lat: double,
        lon: double,
        center: struct<lat: double, lon: double>,
        tags: map<string, string>
    >
"""


def _parse_elements() -> Column:
    return json.parse_array_field("body", "elements", ELEMENT_SCHEMA)


def _get_tag(key: str) -> Column:
    return or_empty(F.try_element_at("tags", F.lit(key)))


def _get_coordinate(axis: str) -> Column:
    """Return a node's own coordinate, or the centre coordinate for other element types."""
    return F.when(F.col("type") == "node", F.col(axis)).otherwise(F.col("center")[axis])


def find_unreadable_responses(responses_df: DataFrame) -> DataFrame:
    """Return the responses to refetch: invalid JSON, or JSON without an `elements` array."""
    reason = F.when(~json.is_single_object("body"), "not_json")
    reason = reason.when(_parse_elements().isNull(), "no_elements")
    classified_df = responses_df.select(
        "response_id", reason.alias("reason"), *get_file_columns(responses_df)
    )
    return classified_df.dropna(subset="reason")


def parse_locations(responses_df: DataFrame) -> DataFrame:
    """Return one row per store, deduplicated across responses because map tiles overlap."""
    elements_df = responses_df.filter(json.is_single_object("body")).select(
        F.inline(_parse_elements())
    )
    return elements_df.select(
        F.col("id").alias("osm_id"),
        F.col("type").alias("osm_type"),
        _get_tag("name").alias("store_name"),
        _get_tag("branch").alias("branch"),
        _get_tag("brand").alias("brand"),
        _get_coordinate("lat").alias("lat"),
        _get_coordinate("lon").alias("lng"),
        *[
            _get_tag(f"addr:{field}").alias(field)
            for field in ("street", "housenumber", "postcode", "city", "province")
        ],
        _get_tag("phone").alias("phone"),
        _get_tag("opening_hours").alias("opening_hours"),
    ).distinct()
