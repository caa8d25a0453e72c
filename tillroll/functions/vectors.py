"""Embedding vector utilities: column expressions and Arrow/NumPy conversions for executors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions import ColumnOrName
from tillroll.functions.numbers import null_to_false

EMBEDDING_SIZE = 384


def invalid_vector_reason(vector: ColumnOrName, size: int = EMBEDDING_SIZE) -> Column:
    """Return the reason a vector is invalid for cosine similarity, or null if it is valid."""
    min_value = F.array_min(vector)
    max_value = F.array_max(vector)
    infinity = float("inf")
    return (
        F.when(F.isnull(vector), "no_vector")
        .when(F.size(vector) != size, "wrong_size")
        # Spark orders NaN above infinity.
        .when(
            null_to_false((min_value == -infinity) | (max_value >= infinity)),
            "not_finite",
        )
        # For an absent value, array_contains returns null if and only if the array has a null.
        .when(
            F.array_contains(vector, F.lit(infinity).cast("float")).isNull(),
            "null_value",
        )
        .when((min_value == 0) & (max_value == 0), "all_zero")
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a float64 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Divide each row by its L2 norm."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the dot product in double precision."""
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def unit_vector(vector: ColumnOrName) -> Column:
    """Divide a valid vector by its L2 norm, in double precision."""
    norms = F.array_repeat(F.sqrt(dot(vector, vector)), F.size(vector))
    return F.zip_with(vector, norms, lambda value, norm: value.cast("double") / norm)
