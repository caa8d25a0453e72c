"""Exact geospatial nearest neighbour search at any distance, without a cross join.

Places are indexed in a hierarchical 3D grid and searched by branch and bound. Each query starts at
the root cell, which contains the globe. For each occupied cell, the bounding box gives a lower
bound on the distance to its nearest place, and a sample place gives an upper bound. Cells whose
lower bound exceeds the query's best upper bound are pruned, so only a few are expanded at each
level, however far away the nearest place is.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.geo import AXES, chord_distance, to_unit_sphere, chord_to_km
from tillroll.operators.ranking import first_per_group
from tillroll.storage.scratch import checkpoint

COORDINATE_COLUMNS = ["latitude", "longitude"]
# Each step halves the cell width three times. The deepest cells are about a centimetre wide.
GRID_DEPTHS = range(0, 31, 3)
# Maximum number of cells (first level) or places per cell (last level) to compare exhaustively.
BRUTE_FORCE_THRESHOLD = 64
# Chord distances within this tolerance (a few micrometres on earth) are treated as ties.
TIE_TOLERANCE = 1e-12


def _grid_cell(point_col: str, depth: int | Column) -> Column:
    """Return a point's grid cell after halving the globe's bounding cube `depth` times."""
    cells_per_axis = F.pow(F.lit(2.0), F.lit(depth))
    # Pad the cube slightly so that no point lies on its upper boundary.
    return F.array(
        *[
            F.floor((F.col(point_col)[axis] + 1) / 2.001 * cells_per_axis)
            for axis in AXES
        ]
    )


def _choose_search_depths(places: DataFrame) -> list[int]:
    """Return 0 and the depths from the last with few cells to the first with few places per cell."""
    grid_stats = (
        places.withColumn("depth", F.explode(F.lit(list(GRID_DEPTHS))))
        .groupBy("depth", _grid_cell("_place", F.col("depth")))
        .count()
        .groupBy("depth")
        .agg(F.count("*").alias("cells"), F.max("count").alias("fullest"))
        .collect()
    )
    max_depth = min(
        (row.depth for row in grid_stats if row.fullest <= BRUTE_FORCE_THRESHOLD),
        default=GRID_DEPTHS[-1],
    )
    min_depth = min(
        max_depth,
        max(
            (row.depth for row in grid_stats if row.cells <= BRUTE_FORCE_THRESHOLD),
            default=max_depth,
        ),
    )
    return [
        depth for depth in GRID_DEPTHS if depth == 0 or min_depth <= depth <= max_depth
    ]


def _expand_frontier(
    frontier: DataFrame, places: DataFrame, depth: int, next_depth: int
) -> DataFrame:
    """Replace each query's cells with the child cells that may contain its nearest place."""
    place, query = F.col("_place"), F.col("_probe")
    bounding_boxes = places.groupBy(
        _grid_cell("_place", depth).alias("_cell"),
        _grid_cell("_place", next_depth).alias("_sub_cell"),
    ).agg(
        F.min(place).alias("_sample"),
        F.struct(*[F.min(place[axis]).alias(axis) for axis in AXES]).alias("_low"),
        F.struct(*[F.max(place[axis]).alias(axis) for axis in AXES]).alias("_high"),
    )
    nearest_in_box = F.struct(
        *[
            F.least(F.greatest(query[axis], f"_low.{axis}"), f"_high.{axis}").alias(
                axis
            )
            for axis in AXES
        ]
    )
    return (
        frontier.join(bounding_boxes, "_cell")
        .withColumn(
            "_at_most",
            F.min(chord_distance(query, "_sample")).over(
                Window.partitionBy(*COORDINATE_COLUMNS)
            ),
        )
        .filter(
            chord_distance(query, nearest_in_box) <= F.col("_at_most") + TIE_TOLERANCE
        )
        .select(*COORDINATE_COLUMNS, query, F.col("_sub_cell").alias("_cell"))
    )


def find_nearest_place(
    queries: DataFrame, places: DataFrame, label_col: str
) -> DataFrame:
    """Return the nearest place's `label_col` and `distance_km` for each distinct query location.

    Both inputs have `latitude` and `longitude` in degrees. Ties are broken by the smallest label.
    The result is empty if `places` is empty.
    """
    point = to_unit_sphere(*COORDINATE_COLUMNS)
    places = places.groupBy(*COORDINATE_COLUMNS).agg(F.min(label_col).alias(label_col))
    places = checkpoint(places.select(point.alias("_place"), label_col))
    frontier = (
        queries.select(*COORDINATE_COLUMNS).distinct().withColumn("_probe", point)
    )
    frontier = frontier.withColumn("_cell", _grid_cell("_probe", 0))
    depths = _choose_search_depths(places)
    for depth, next_depth in pairwise(depths):
        frontier = _expand_frontier(frontier, places, depth, next_depth)

    min_distance = F.min("_chord").over(Window.partitionBy(*COORDINATE_COLUMNS))
    nearest_df = (
        frontier.join(
            places.withColumn("_cell", _grid_cell("_place", depths[-1])), "_cell"
        )
        .withColumn("_chord", chord_distance("_probe", "_place"))
        .withColumn("_shortest", min_distance)
        .filter(F.col("_chord") <= F.col("_shortest") + TIE_TOLERANCE)
    )
    return first_per_group(
        nearest_df, COORDINATE_COLUMNS, [label_col, "_chord"]
    ).select(*COORDINATE_COLUMNS, label_col, chord_to_km("_chord").alias("distance_km"))
