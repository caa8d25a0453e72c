"""Detect and cluster near-duplicate product names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import is_non_empty
from tillroll.operators.aggregates import with_group_totals
from tillroll.operators.components import connected_components
from tillroll.operators.edit_distance import build_similarity_edges, find_similar_pairs
from tillroll.storage.scratch import checkpoint


def count_names(staged_lines: DataFrame) -> DataFrame:
    """Return each `normalized_name` with its `line_count` and lowercased `spelling`."""
    named_lines = staged_lines.filter(is_non_empty("normalized_name"))
    counts = named_lines.groupBy("normalized_name").agg(
        F.count("*").alias("line_count")
    )
    return checkpoint(counts.withColumn("spelling", F.lower("normalized_name")))


def find_near_duplicates(names: DataFrame) -> DataFrame:
    """Return name pairs whose case-insensitive edit distance is at most 2 and 20% of the length."""
    spellings = names.groupBy("spelling").count()
    case_variants = spellings.filter(F.col("count") > 1).select(
        "spelling", "spelling", F.lit(0)
    )
    spelling_pairs = find_similar_pairs(spellings, "spelling").union(case_variants)

    def build_join_side(side: str) -> DataFrame:
        name_struct = F.struct("normalized_name", "line_count")
        return names.select(
            F.col("spelling").alias(f"text_{side}"), name_struct.alias(side)
        )

    first = F.least("a", "b")
    second = F.greatest("a", "b")
    return (
        spelling_pairs.join(build_join_side("a"), "text_a")
        .join(build_join_side("b"), "text_b")
        .filter((F.col("text_a") != F.col("text_b")) | (F.col("a") < F.col("b")))
        .select(
            first["normalized_name"].alias("name_a"),
            second["normalized_name"].alias("name_b"),
            "edit_distance",
            first["line_count"].alias("lines_a"),
            second["line_count"].alias("lines_b"),
        )
    )


def cluster_names(names: DataFrame) -> DataFrame:
    """Map each name to the most frequent name in its connected component of near duplicates."""
    edges = build_similarity_edges(names.select("spelling").distinct(), "spelling")
    components = connected_components(edges, "text", "hub")
    members = names.join(components, F.col("spelling") == F.col("node"), "left").select(
        "normalized_name",
        "line_count",
        F.coalesce("component", "spelling").alias("cluster"),
    )
    most_frequent_name = F.min(F.struct(-F.col("line_count"), "normalized_name"))[
        "normalized_name"
    ]
    return with_group_totals(
        members,
        ["cluster"],
        most_frequent_name.alias("preferred_name"),
        F.count("*").alias("cluster_size"),
        F.sum("line_count").alias("cluster_lines"),
    ).drop("cluster")
