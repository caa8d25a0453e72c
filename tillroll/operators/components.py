"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each iteration roughly halves the length of every path. A node's neighbors are aggregated to their
minimum and never collected, so the algorithm tolerates a component with a third of all nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import aggregate_for_skew_join
from tillroll.storage.scratch import checkpoint


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that parent's own minimum parent."""
    # Including both endpoints gives every parent a row, which allows an inner join. Spark estimates
    # an outer join's size as the product of its inputs, so it would be squared in every iteration.
    endpoints = edges.select(
        F.explode(F.array("node", "parent")).alias("end"), "parent"
    )
    min_parents = aggregate_for_skew_join(
        endpoints, "end", F.min("parent").alias("lowest")
    )
    joined_df = edges.join(min_parents.withColumnRenamed("end", "parent"), "parent")
    return joined_df.select("node", F.col("lowest").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    min_parents = aggregate_for_skew_join(
        edges, "node", F.min("parent").alias("lowest")
    )
    child_node = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined_df = edges.join(min_parents, "node")
    return joined_df.select(
        child_node.alias("node"), F.col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node has exactly one parent and no children."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("has_parent", "end")
    )
    not_converged = (F.max("has_parent") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return each connected `node` with its `component`, labeled by the component's smallest node.

    The smallest node and any isolated nodes are omitted, as each is its own component label.
    """
    edges = input_edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("parent"),
    )
    edges = checkpoint(edges)
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "component")
