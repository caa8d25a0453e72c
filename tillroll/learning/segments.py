"""Shopper segmentation: k-means on each panelist's share of spend by parent category."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import as_double, ratio
from tillroll.functions.vectors import dot
from tillroll.learning.layout import repartition_deterministically
from tillroll.models.measures import sum_spend
from tillroll.storage.scratch import checkpoint

SEGMENTS = 6
SEED = 7


def list_parent_categories(dim_category: DataFrame) -> list[str]:
    """Collect the sorted parent categories (a few dozen), which are the dimensions of a profile."""
    return sorted(
        row[0] for row in dim_category.select("parent_category").distinct().collect()
    )


def build_spend_profiles(
    fact: DataFrame, dim_category: DataFrame, parent_categories: list[str]
) -> DataFrame:
    """Compute each buyer's `total_spend` and `profile`, their spend share per parent category."""
    category_spend = (
        fact.filter(F.col("item_price") > 0)
        .drop("parent_category")
        .join(dim_category, "granular_category")
        .groupBy("user_key", "parent_category")
        .agg(sum_spend().alias("spend"))
    )
    user_spend = category_spend.groupBy("user_key").agg(
        F.sum("spend").alias("total_spend"),
        F.map_from_entries(F.collect_list(F.struct("parent_category", "spend"))).alias(
            "spend"
        ),
    )
    spend_shares = [
        F.coalesce(
            ratio(F.try_element_at("spend", F.lit(category)), "total_spend"), F.lit(0.0)
        )
        for category in parent_categories
    ]
    profile = F.array(*spend_shares).cast("array<double>").alias("profile")
    return user_spend.select("user_key", as_double("total_spend"), profile)


def compute_centroids(assignments: DataFrame, num_dims: int) -> DataFrame:
    """Compute the `segment_size` and `centre` (mean profile) of each `segment_id`."""
    centroid = F.array(*[F.avg(F.col("profile")[dim]) for dim in range(num_dims)])
    return assignments.groupBy("segment_id").agg(
        F.count("*").alias("segment_size"),
        centroid.cast("array<double>").alias("centre"),
    )


def with_distance(assignments: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the Euclidean `distance` from each profile to its segment's centroid."""
    offset = F.zip_with("profile", "centre", lambda value, mean: value - mean)
    joined = assignments.join(F.broadcast(centroids), "segment_id").withColumn(
        "offset", offset
    )
    return joined.select(
        *assignments.columns, F.sqrt(dot("offset", "offset")).alias("distance")
    )


def _fill_empty_segments(
    assignments: DataFrame, num_dims: int, num_segments: int
) -> DataFrame:
    """Fill each segment that k-means left empty with the profile farthest from its centroid.

    Profiles are only taken from segments that have more than one distinct profile.
    """
    used_ids = {
        row.segment_id for row in assignments.select("segment_id").distinct().collect()
    }
    for empty_id in sorted(set(range(num_segments)) - used_ids):
        is_mixed = (F.min("profile") < F.max("profile")).alias("is_mixed")
        mixed_segments = (
            assignments.groupBy("segment_id").agg(is_mixed).filter("is_mixed")
        )
        candidates = assignments.join(mixed_segments, "segment_id", "left_semi")
        farthest = with_distance(candidates, compute_centroids(assignments, num_dims))
        farthest = farthest.orderBy(F.round("distance", 9).desc(), "profile").first()
        if farthest is None:
            break
        segment_id = F.when(F.col("profile") == F.lit(farthest.profile), empty_id)
        assignments = checkpoint(
            assignments.withColumn(
                "segment_id", segment_id.otherwise(F.col("segment_id"))
            )
        )
    return assignments


def assign_segments(
    profiles: DataFrame, num_dims: int, num_segments: int = SEGMENTS
) -> DataFrame:
    """Add a zero-based `segment_id`. No segment is empty if there are enough distinct profiles."""
    points = repartition_deterministically(profiles, "user_key").withColumn(
        "features", array_to_vector("profile")
    )
    if points.isEmpty():
        return profiles.withColumn("segment_id", F.lit(0))
    kmeans = KMeans(
        k=num_segments, seed=SEED, tol=1e-3, maxIter=40, predictionCol="segment_id"
    )
    assignments = checkpoint(kmeans.fit(points).transform(points).drop("features"))
    return _fill_empty_segments(assignments, num_dims, num_segments)
