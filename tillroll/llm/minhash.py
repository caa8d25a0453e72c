"""Word shingling and b-bit MinHash sketches (Li and König, 2010)."""

import math
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.vectors import from_matrix
from tillroll.llm.arrays import lengths_to_offsets
from tillroll.llm.words import WordBatch

SKETCH_TYPE = "n_shingles long, signature array<long>, bands array<long>"


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and sketching operations for near-duplicate detection.

    Two texts are near duplicates if their shingle sets have a Jaccard similarity of at least
    `min_percent` percent. A shingle is `shingle_words` consecutive words, ASCII-lowercased. A
    signature stores the lowest `bits` bits of each of `permutations` min-hashes, and
    `permutations` must be a multiple of 64. The LSH bands and the estimated similarity cutoff are
    each tuned for a false negative rate of `miss_rate` on pairs exactly at the threshold.
    """

    shingle_words: int = 5
    min_percent: int = 80
    permutations: int = 256
    bits: int = 2
    miss_rate: float = 1e-6
    seed: int = 0

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The LSH band count and rows per band, using the longest bands that meet `miss_rate`."""
        for rows_per_band in range(self.permutations, 0, -1):
            band_miss_rate = 1 - (self.min_percent / 100) ** rows_per_band
            for n_bands in range(1, self.permutations // rows_per_band + 1):
                if band_miss_rate**n_bands <= self.miss_rate:
                    return n_bands, rows_per_band
        raise ValueError(
            f"{self.permutations} permutations are too few for {self.min_percent}%"
        )

    @cached_property
    def min_estimate(self) -> float:
        """The estimate cutoff that rejects at most `miss_rate` of pairs at the threshold."""
        n = self.permutations
        p_mismatch = (1 - self.min_percent / 100) * (1 - 2**-self.bits)
        cdf = accumulate(
            math.comb(n, k) * p_mismatch**k * (1 - p_mismatch) ** (n - k)
            for k in range(n + 1)
        )
        max_mismatches = sum(1 - probability > self.miss_rate for probability in cdf)
        return self.estimate(max_mismatches + 0.5)

    def estimate(
        self, mismatches: float | np.ndarray | Column
    ) -> float | np.ndarray | Column:
        """Estimate Jaccard similarity from a mismatch count, correcting for b-bit collisions."""
        collision_rate = 2**-self.bits
        return (1 - mismatches / self.permutations - collision_rate) / (
            1 - collision_rate
        )

    def mismatches(self, left: Column, right: Column) -> Column:
        """Count the min-hashes that differ between two packed signatures."""
        indices = (
            np.arange(self.bits * self.permutations // 64)
            .reshape(self.bits, -1)
            .T.tolist()
        )
        planes = [[left[i].bitwiseXOR(right[i]) for i in word] for word in indices]
        return sum(
            F.bit_count(reduce(lambda a, b: a.bitwiseOR(b), word)) for word in planes
        )

    def mismatch_matrix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute pairwise `mismatches` between the rows of two signature matrices."""
        shape = len(left), len(right), self.bits, self.permutations // 64
        planes = (left[:, None] ^ right).view(np.uint64).reshape(shape)
        return np.bitwise_count(np.bitwise_or.reduce(planes, axis=2)).sum(axis=2)

    def is_close(
        self, intersection_sizes: np.ndarray, total_sizes: np.ndarray
    ) -> np.ndarray:
        """Check the Jaccard threshold, given each pair's intersection size and summed set sizes."""
        return 100 * intersection_sizes >= self.min_percent * (
            total_sizes - intersection_sizes
        )

    def shingle_sets(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes as a flat array with offsets.

        A text with fewer than `shingle_words` words yields a single shingle of all its words.
        """
        batch = WordBatch(pc.ascii_lower(texts))
        is_shingle_start = batch.remaining() >= self.shingle_words
        is_shingle_start[batch.bounds[:-1][np.diff(batch.bounds) > 0]] = True
        hashes = batch.gram_hashes(self.shingle_words)[is_shingle_start]
        offsets = lengths_to_offsets(is_shingle_start)[batch.bounds]
        for start, end in pairwise(offsets):
            hashes[start:end].sort()
        is_first = hashes != np.roll(hashes, 1)
        is_first[offsets[:-1][np.diff(offsets) > 0]] = True
        return hashes[is_first], lengths_to_offsets(is_first)[offsets]

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's shingle count, packed signature and band keys as `SKETCH_TYPE`."""
        shingles, offsets = self.shingle_sets(texts)
        sizes = np.diff(offsets)
        rng = np.random.default_rng(self.seed)
        # An odd multiplier permutes the odd integers. Their lowest bit is constant, so drop it.
        odd_hashes = shingles.astype(np.uint32) | 1
        multipliers = rng.integers(2**32, size=self.permutations, dtype=np.uint32) | 1
        non_empty = np.flatnonzero(sizes)
        permuted = np.empty_like(odd_hashes)
        min_hashes = np.zeros((len(sizes), self.permutations), np.uint32)
        for column, multiplier in enumerate(multipliers):
            np.multiply(odd_hashes, multiplier, out=permuted)
            min_hashes[non_empty, column] = (
                np.minimum.reduceat(permuted, offsets[non_empty]) >> 1
            )

        planes = [
            np.packbits(min_hashes >> bit & 1, axis=1) for bit in range(self.bits)
        ]
        weights = rng.integers(2**63, size=self.banding) | 1
        bands = (
            min_hashes[:, : weights.size].reshape(-1, *self.banding) * weights
        ).sum(axis=2)
        return pa.StructArray.from_arrays(
            [sizes, from_matrix(np.hstack(planes).view(np.int64)), from_matrix(bands)],
            ["n_shingles", "signature", "bands"],
        )

    def confirm(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        """Check whether each pair of texts meets the threshold by exact Jaccard similarity."""
        left, left_offsets = self.shingle_sets(left_texts)
        right, right_offsets = self.shingle_sets(right_texts)
        pairs = zip(
            np.split(left, left_offsets[1:-1]), np.split(right, right_offsets[1:-1])
        )
        n_shared = np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
        )
        return pa.array(
            self.is_close(n_shared, np.diff(left_offsets) + np.diff(right_offsets))
        )
