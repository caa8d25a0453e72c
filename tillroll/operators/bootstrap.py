"""Bootstrap replicates of group sums, without materializing or shuffling resampled rows.

The Poisson bootstrap gives each sampling unit an independent Poisson(1) weight in each replicate.
The weight is derived from a hash of the unit and the replicate, so it is deterministic across
tasks and reruns.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from tillroll.functions.vectors import from_matrix
from tillroll.operators.joins import spread

UNITS_PER_SLICE = 50_000
UNITS_PER_BATCH = 256
UNIFORM_LEVELS = 2**16


def _build_poisson_lookup() -> np.ndarray:
    """Build an inverse CDF lookup table from uniform 16-bit integers to Poisson(1) counts."""
    cdf = np.cumsum([1 / (math.e * math.factorial(count)) for count in range(12)])
    probabilities = (np.arange(UNIFORM_LEVELS) + 0.5) / UNIFORM_LEVELS
    return np.searchsorted(cdf, probabilities).astype(np.uint8)


def _generate_uniform_levels(seeds: np.ndarray, num_replicates: int) -> np.ndarray:
    """Generate a row of uniform 16-bit integers per seed, four from each SplitMix64 output."""
    steps = np.arange(1, math.ceil(num_replicates / 4) + 1, dtype=np.uint64)
    state = seeds.view(np.uint64)[:, None] + steps * np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
    return (state ^ (state >> 31)).view(np.uint16)[:, :num_replicates]


def compute_replicate_sums(
    units: DataFrame,
    keys: list[str],
    size_col: str,
    seed_col: str,
    value_col: str,
    num_replicates: int,
) -> DataFrame:
    """Sum `value_col` per group and bootstrap replicate, returning the array column `replicates`.

    `units` has one row per group and sampling unit. `size_col` holds the group's unit count and
    `seed_col` a 64-bit hash that identifies the unit. Integer values sum exactly, which makes the
    result independent of partitioning.
    """
    schema = StructType([*units.select(*keys).schema]).add(
        "partial", ArrayType(DoubleType())
    )

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        poisson_lookup = _build_poisson_lookup()
        for batch in filter(len, batches):
            seeds = batch[seed_col].to_numpy()
            values = batch[value_col].to_numpy()
            group_keys = batch.select(keys)
            group_ids = (
                group_keys.to_pandas().groupby(keys, sort=False, dropna=False).ngroup()
            )
            group_starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
            sums = np.zeros((len(group_starts), num_replicates))
            for group_sums, start, end in zip(
                sums, group_starts, [*group_starts[1:], len(batch)], strict=True
            ):
                for offset in range(start, end, UNITS_PER_BATCH):
                    chunk = slice(offset, min(offset + UNITS_PER_BATCH, end))
                    group_sums += values[chunk] @ poisson_lookup.take(
                        _generate_uniform_levels(seeds[chunk], num_replicates)
                    )
            yield group_keys.take(group_starts).append_column(
                "partial", from_matrix(sums)
            )

    # Salt large groups into even slices; a small group stays in one partition and yields one vector.
    partial_sums = (
        units.withColumn(
            "_slice", F.pmod(seed_col, F.ceil(F.col(size_col) / UNITS_PER_SLICE))
        )
        .transform(spread, *keys, "_slice")
        .sortWithinPartitions(*keys)
        .select(*keys, seed_col, value_col)
        .mapInArrow(sum_batches, schema)
    )
    total = Summarizer.sum(array_to_vector(F.col("partial")))
    return partial_sums.groupBy(*keys).agg(vector_to_array(total).alias("replicates"))
