"""Approximate nearest neighbour search by cosine similarity, for indexes too large to scan.

Uses random-hyperplane locality-sensitive hashing (LSH): two vectors agree on a hash bit with
probability 1 - angle / pi (Charikar, 2002). A pair becomes a candidate only if all bits match in at
least one band. A separate bit sketch estimates the angle and filters out most false positives, so
only ids and a few 64-bit words are shuffled per band, and full vectors are joined only for the
remaining candidates. Multi-probe LSH (Lv et al., 2007) also checks the buckets across a query's
nearest hyperplanes, which greatly reduces the number of bands needed.

Text embeddings share a dominant direction, so hyperplanes through the origin would leave most of
them on one side. Vectors are therefore centred on the index before hashing.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.vectors import from_matrix, to_matrix, normalize_rows
from tillroll.operators.joins import prevent_broadcast
from tillroll.operators.nearest_vectors import VECTOR_COLUMN
from tillroll.operators.ranking import first_per_group
from tillroll.storage.scratch import checkpoint

SEED = 20_240_101
SKETCH_WORDS = 4
SKETCH_BITS = 64 * SKETCH_WORDS
ENTRIES_PER_BAND = 4
MAX_BANDS = 128
# Number of lowest-margin bits per band for which a query probes both values.
MULTIPROBE_BITS = 3
VECTORS_PER_BATCH = 500
# Maximum angle in radians, after centring, between two vectors that should match.
MAX_ANGLE = 0.85


@dataclass(frozen=True, eq=False)
class Banding:
    """LSH parameters, including the maximum Hamming distance between a candidate pair's sketches."""

    centre: np.ndarray
    band_bits: int
    bands: int
    max_differing_bits: int

    @classmethod
    def for_index(
        cls, num_entries: int, mean: np.ndarray, min_similarity: float, miss_rate: float
    ) -> "Banding":
        """Choose bands that miss a typical pair at `min_similarity` with probability `miss_rate`.

        Bits per band grow with the index size to keep random collisions rare, but are capped so
        that at most `MAX_BANDS` bands are needed.
        """
        max_distance = math.sqrt(2 - 2 * min_similarity)
        mean_norm = np.linalg.norm(mean)
        dispersion = math.sqrt(max(0.0, 1 - mean_norm**2))
        # Centring a tightly clustered index puts even close pairs at wide angles, so move the
        # centre away from the mean.
        radius = max(dispersion, max_distance / 2 / math.sin(MAX_ANGLE / 2))
        centre = mean * (
            1 - math.sqrt(radius**2 - dispersion**2) / max(mean_norm, 1e-9)
        )

        flip_prob = 2 * math.asin(max_distance / 2 / radius) / math.pi
        band_bits = MULTIPROBE_BITS + max(
            1, (num_entries // ENTRIES_PER_BAND).bit_length()
        )
        while (
            num_bands := _compute_num_bands(band_bits, flip_prob * math.pi, miss_rate)
        ) > MAX_BANDS:
            band_bits -= 1
        stddev = math.sqrt(SKETCH_BITS * flip_prob * (1 - flip_prob))
        return cls(
            centre,
            band_bits,
            num_bands,
            math.ceil(SKETCH_BITS * flip_prob + 4 * stddev),
        )


def _compute_num_bands(band_bits: int, angle: float, miss_rate: float) -> int:
    """Estimate how many bands multi-probe LSH needs to reach `miss_rate` for a pair at `angle`."""
    margins = np.sort(
        np.abs(np.random.default_rng(SEED).standard_normal((2000, band_bits)))
    )
    match_probs = np.vectorize(NormalDist(0, math.tan(angle)).cdf)(
        margins[:, MULTIPROBE_BITS:]
    )
    return math.ceil(
        math.log(miss_rate)
        / math.log(max(1 - match_probs.prod(axis=1).mean(), miss_rate))
    )


def _hash_to_buckets(
    df: DataFrame, side: str, banding: Banding, multiprobe_bits: int = 0
) -> DataFrame:
    """Return one row per vector and LSH `bucket`, with `<side>_id` and `<side>_sketch`."""

    def compute_buckets(projections: np.ndarray) -> np.ndarray:
        projections = projections.reshape(
            len(projections), banding.bands, banding.band_bits
        )
        band_hashes = (projections > 0) @ (1 << np.arange(banding.band_bits))
        buckets = (band_hashes | np.arange(banding.bands) << banding.band_bits)[
            ..., None
        ]
        for bit in np.argsort(np.abs(projections))[..., :multiprobe_bits].transpose(
            2, 0, 1
        ):
            buckets = np.concatenate([buckets, buckets ^ 1 << bit[..., None]], axis=2)
        return buckets.reshape(len(projections), -1)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hyperplanes = None
        for batch in filter(len, batches):
            for chunk in pa.table(batch).to_batches(VECTORS_PER_BATCH):
                vectors = (
                    normalize_rows(to_matrix(chunk[VECTOR_COLUMN])) - banding.centre
                )
                if hyperplanes is None:
                    shape = (
                        vectors.shape[1],
                        SKETCH_BITS + banding.bands * banding.band_bits,
                    )
                    hyperplanes = np.random.default_rng(SEED).standard_normal(shape)
                projections = vectors @ hyperplanes
                sketch = np.packbits(projections[:, :SKETCH_BITS] > 0, axis=1).view(
                    np.int64
                )
                buckets = compute_buckets(projections[:, SKETCH_BITS:])
                yield pa.record_batch(
                    [chunk[f"{side}_id"], from_matrix(sketch), from_matrix(buckets)],
                    names=["id", "sketch", "buckets"],
                )

    hashed_df = df.select(f"{side}_id", VECTOR_COLUMN).mapInArrow(
        hash_batches, "id bigint, sketch array<bigint>, buckets array<bigint>"
    )
    return hashed_df.select(
        F.explode("buckets").alias("bucket"),
        F.col("id").alias(f"{side}_id"),
        F.col("sketch").alias(f"{side}_sketch"),
    )


def _cosine_similarities(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array(
        np.einsum(
            "ij,ij->i",
            normalize_rows(to_matrix(left)),
            normalize_rows(to_matrix(right)),
        )
    )


def find_approximate_nearest_neighbor(
    queries: DataFrame,
    index: DataFrame,
    entry_key: list[str],
    min_similarity: float = 0.9,
    miss_rate: float = 0.002,
) -> DataFrame:
    """Return each query with the best index entry found and their exact cosine `similarity`.

    Both inputs have an `embedding` column. Index vectors must have unit length; query vectors need
    only be non-zero. An entry at `min_similarity` is missed with a probability of about
    `miss_rate`, which falls as similarity rises. Entry columns are null if no match is found.
    """
    # Deduplicate the vectors, as duplicates would create a hot bucket in every band.
    queries = checkpoint(queries.withColumn("probe_id", F.xxhash64(VECTOR_COLUMN)))
    distinct_queries = queries.select("probe_id", VECTOR_COLUMN).dropDuplicates(
        ["probe_id"]
    )
    index = index.withColumn("entry_id", F.xxhash64(VECTOR_COLUMN))
    entries = checkpoint(first_per_group(index, ["entry_id"], entry_key))
    num_entries, mean = entries.count(), np.zeros(1)
    if num_entries:
        mean = (
            entries.agg(Summarizer.mean(array_to_vector(F.col(VECTOR_COLUMN))))
            .first()[0]
            .toArray()
        )
    # Round the mean so that floating-point summation order across tasks cannot change a hash.
    banding = Banding.for_index(num_entries, mean.round(6), min_similarity, miss_rate)

    hamming_distance = sum(
        F.bit_count(F.col("probe_sketch")[word].bitwiseXOR(F.col("entry_sketch")[word]))
        for word in range(SKETCH_WORDS)
    )
    candidates = (
        _hash_to_buckets(distinct_queries, "probe", banding, MULTIPROBE_BITS)
        .join(prevent_broadcast(_hash_to_buckets(entries, "entry", banding)), "bucket")
        .filter(hamming_distance <= banding.max_differing_bits)
        .select("probe_id", "entry_id")
        .distinct()
    )
    scored_df = (
        candidates.join(
            distinct_queries.withColumnRenamed(VECTOR_COLUMN, "probe_vector"),
            "probe_id",
        )
        .join(entries, "entry_id")
        .withColumn(
            "similarity",
            F.arrow_udf(_cosine_similarities, "double")("probe_vector", VECTOR_COLUMN),
        )
        .drop("entry_id", "probe_vector", VECTOR_COLUMN)
    )
    best_matches = first_per_group(
        scored_df, ["probe_id"], [F.desc("similarity"), *entry_key]
    )
    return (
        queries.drop(VECTOR_COLUMN)
        .join(best_matches, "probe_id", "left")
        .drop("probe_id")
    )
