"""Voronoi partitioning around pivot vectors, with distance bounds for pruning cells.

Each entry is assigned to the cell of its nearest pivot. Its angle to a query has two lower bounds:
the query's angle to that pivot minus the cell radius, and the query's angle to the hyperplane
halfway between that pivot and its own. A query can skip a cell once it has enough matches closer
than either bound. The choice of pivots affects only how much is pruned, never the result.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.vectors import to_matrix, normalize_rows
from tillroll.storage.scratch import as_table

CELL_COLUMN = "_cell"
# These two limit the sample collected to the driver and the pivots sent to every task.
MAX_PIVOTS = 1024
SAMPLE_PER_PIVOT = 12
KMEANS_ITERATIONS = 4
# Numerical tolerance for angle comparisons, in radians.
ANGLE_TOLERANCE = 1e-6


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _fit_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Fit pivots using spherical k-means with farthest-first initialization."""
    seed_indices = []
    max_similarity = np.full(len(sample), -np.inf)
    for _ in range(count):
        seed_indices.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, sample @ sample[seed_indices[-1]])
    pivots = sample[seed_indices]
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros_like(pivots)
        np.add.at(sums, (sample @ pivots.T).argmax(axis=1), sample)
        pivots = normalize_rows(np.where(sums.any(axis=1, keepdims=True), sums, pivots))
    return np.unique(pivots, axis=0)


def _find_nearest_pivot(pivots: np.ndarray, vector_col: str) -> Column:
    def assign_cells(vectors: pa.Array) -> pa.Array:
        cosines = normalize_rows(to_matrix(vectors)) @ pivots.T
        fields = [cosines.argmax(axis=1), cosines.max(axis=1)]
        return pa.StructArray.from_arrays(fields, ["cell", "cosine"])

    return F.arrow_udf(assign_cells, "cell long, cosine double")(vector_col)


@dataclass(frozen=True)
class Cells:
    """Index `entries` with their cell in `CELL_COLUMN`, plus each cell's pivot and radius."""

    entries: DataFrame
    pivots: np.ndarray
    radii: np.ndarray

    @classmethod
    def around_pivots(
        cls, entries: DataFrame, keys: list[str], vector_col: str, count: int
    ) -> "Cells":
        """Fit up to `count` pivots on a sample and assign every entry to its nearest pivot."""
        count = min(count, MAX_PIVOTS)
        sample = (
            entries.orderBy(F.xxhash64(*keys))
            .limit(count * SAMPLE_PER_PIVOT)
            .select(vector_col)
        )
        pivots = _fit_pivots(
            normalize_rows(to_matrix(sample.toArrow()[vector_col])), count
        )
        nearest_pivot_df = entries.withColumn(
            "_place", _find_nearest_pivot(pivots, vector_col)
        )
        assigned_df = as_table(
            nearest_pivot_df.withColumn(CELL_COLUMN, F.col("_place.cell"))
        )
        radii = np.full(len(pivots), -np.inf)
        for cell, cosine in (
            assigned_df.groupBy(CELL_COLUMN).agg(F.min("_place.cosine")).collect()
        ):
            radii[cell] = _cosines_to_angles(cosine)
        return cls(assigned_df.drop("_place"), pivots, radii)

    def home(self, vector_col: str) -> Column:
        """Return the cell of the query's nearest pivot."""
        return _find_nearest_pivot(self.pivots, vector_col)["cell"]

    def others_in_reach(
        self, vector_col: str, cell_col: str, min_similarity: Column
    ) -> Column:
        """Return the cells, except the query's own, that may hold a match at `min_similarity` or above."""
        pivots, radii = self.pivots, self.radii

        def find_candidate_cells(
            vectors: pa.Array, cell_ids: pa.Array, thresholds: pa.Array
        ) -> pa.Array:
            cosines = normalize_rows(to_matrix(vectors)) @ pivots.T
            own_cell_idx = np.arange(len(cosines)), cell_ids.to_numpy()
            pivot_distances = np.sqrt(
                np.maximum(2 - 2 * pivots @ pivots.T, 0) + ANGLE_TOLERANCE**2
            )
            bisector_angles = np.pi / 2 - _cosines_to_angles(
                (cosines[own_cell_idx][:, None] - cosines)
                / pivot_distances[own_cell_idx[1]]
            )
            lower_bounds = np.maximum(
                _cosines_to_angles(cosines) - radii, bisector_angles
            )
            is_candidate = (
                lower_bounds
                <= _cosines_to_angles(thresholds.to_numpy())[:, None] + ANGLE_TOLERANCE
            )
            is_candidate[own_cell_idx] = False
            offsets = np.append(0, is_candidate.sum(axis=1).cumsum()).astype(np.int32)
            return pa.ListArray.from_arrays(offsets, np.nonzero(is_candidate)[1])

        return F.arrow_udf(find_candidate_cells, "array<long>")(
            vector_col, cell_col, min_similarity
        )
