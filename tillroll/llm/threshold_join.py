"""Find the top-k inner products per score window using L2AP-style threshold joins on one shard.

A threshold join finds the rows whose inner product with a normalized query meets the threshold
(Anastasiu and Karypis, 2014). A row suffix whose norm is below the threshold cannot meet it alone
and is omitted from the inverted index. Partial scores are accumulated from the index, and a pair is
pruned if the upper bound from its suffix norms falls below the threshold. The remaining candidates
are scored exactly. The threshold is lowered until every window is full.

Posting lists cover bands of dimensions, so one matrix multiplication serves many queries. After
each band, rows that cannot meet the threshold for any query are pruned. Dimensions are sorted by
descending sum of squares so that the suffix norms shrink as quickly as possible.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np

from tillroll.llm.arrays import top_n_per_group

BANDS = 4
THRESHOLD_DECAY = 0.8
# Below this fraction of the median row norm, pruning is ineffective and all rows are scored.
MIN_THRESHOLD = 0.05
PAIRS_AT_ONCE = 1 << 19
PAIRS_IN_CACHE = 1 << 15
VALUES_PER_BATCH = 1 << 17
LARGEST_SCORE = np.iinfo(np.int64).max


def suffix_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each vector's suffix `[j:]` in column j; the last column is zero."""
    norms = np.zeros((len(vectors), vectors.shape[1] + 1))
    norms[:, :-1] = np.sqrt(np.square(vectors[:, ::-1], dtype=float).cumsum(axis=1))[
        :, ::-1
    ]
    return norms


class InvertedIndex:
    """Posting lists for the dimensions of `rows` needed by a join at a positive `threshold`."""

    def __init__(self, rows: np.ndarray, norms: np.ndarray, threshold: float):
        num_dims = rows.shape[1]
        # Bounds are computed in float32, so relax each row's threshold to allow for rounding error.
        self.needed = (threshold - norms[:, :1] * (num_dims + 8) * 2**-22).astype(
            np.float32
        )
        is_indexed = norms[:, :-1] >= self.needed
        self.norms = norms.astype(np.float32)
        self.indexed = is_indexed.sum(axis=1)
        self.postings = []
        band_width = math.ceil(num_dims / BANDS)
        for start in range(0, num_dims, band_width):
            band = slice(start, min(start + band_width, num_dims))
            values = (rows[:, band] * is_indexed[:, band]).astype(np.float32)
            row_ids = np.flatnonzero(values.any(axis=1))
            self.postings.append((band, row_ids, values[row_ids]))

    def candidates(self, unit_queries: np.ndarray, eligible: np.ndarray) -> np.ndarray:
        """Return a mask (rows by queries) of the `eligible` pairs that may meet the threshold."""
        query_norms = suffix_norms(unit_queries).T.astype(np.float32)
        unit_queries = unit_queries.T.astype(np.float32)
        is_candidate = np.zeros_like(eligible)
        batch_size = PAIRS_IN_CACHE // eligible.shape[1] + 1
        for row_start in range(0, len(is_candidate), batch_size):
            row_end = min(row_start + batch_size, len(is_candidate))
            rows, scores = self._accumulated(
                row_start, row_end, unit_queries, query_norms.max(axis=1)
            )
            scored_dims = self.indexed[rows]
            scores += self.norms[rows, scored_dims, None] * query_norms.take(
                scored_dims, axis=0
            )
            is_candidate[rows] = scores >= self.needed[rows]
        return is_candidate & eligible

    def _accumulated(
        self,
        row_start: int,
        row_end: int,
        unit_queries: np.ndarray,
        max_suffix_norms: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the unpruned rows in `[row_start, row_end)` and their partial scores."""
        partial_scores = np.zeros(
            (row_end - row_start, unit_queries.shape[1]), np.float32
        )
        is_candidate = self.indexed[row_start:row_end] > 0
        for band, row_ids, values in self.postings:
            start, end = np.searchsorted(row_ids, [row_start, row_end])
            entries = start + np.flatnonzero(
                is_candidate[row_ids[start:end] - row_start]
            )
            rows = row_ids[entries]
            scores = values.take(entries, axis=0) @ unit_queries[band]
            scores += partial_scores.take(rows - row_start, axis=0)
            partial_scores[rows - row_start] = scores
            scored_dims = np.minimum(self.indexed[rows], band.stop)
            min_scores = (
                self.needed[rows]
                - self.norms[rows, scored_dims, None]
                * max_suffix_norms[scored_dims, None]
            )
            is_candidate[rows - row_start] = (scores >= min_scores).any(axis=1)
        return row_start + np.flatnonzero(is_candidate), partial_scores[is_candidate]


def _descending_thresholds(norms: np.ndarray) -> Iterator[float]:
    threshold = norms.max()
    lower_bound = max(MIN_THRESHOLD * np.median(norms), 0.5)
    while (threshold := threshold * THRESHOLD_DECAY) > lower_bound:
        yield threshold
    yield -math.inf


def _dot_products(
    queries: np.ndarray,
    rows: np.ndarray,
    query_idx: np.ndarray,
    row_idx: np.ndarray,
    dtype: type,
) -> np.ndarray:
    batch_size = VALUES_PER_BATCH // (rows.shape[1] + 1) + 1
    products = np.zeros(len(row_idx), dtype)
    for start in range(0, len(row_idx), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", queries[query_idx[batch]], rows[row_idx[batch]], dtype=dtype
        )
    return products


def top_k_per_window(
    queries: np.ndarray,
    min_scores: np.ndarray,
    max_scores: np.ndarray,
    rows: np.ndarray,
    get_eligible_mask: Callable[[np.ndarray], np.ndarray],
    count: int,
) -> Iterator[np.ndarray]:
    """Yield the top `count` rows by integer score within each query's score windows.

    `min_scores` and `max_scores` hold inclusive bounds, with a row per query and a column per
    window. A window whose minimum exceeds its maximum is unused. `get_eligible_mask` takes query
    indices and returns a mask (rows by queries) of the pairs to consider.

    Each yielded array has four rows: query, window, row and score. Ties go to the lower row index,
    and pairs whose score overflows int64 are dropped.
    """
    dim_order = np.argsort(
        -np.einsum("ij,ij->j", rows, rows, dtype=float), kind="stable"
    )
    queries = queries.take(dim_order, axis=1)
    rows = rows.take(dim_order, axis=1)
    row_norms = suffix_norms(rows)
    query_norms = suffix_norms(queries)[:, 0]
    may_overflow = row_norms.max() * query_norms.max() >= LARGEST_SCORE
    query_norms = np.maximum(query_norms, 1)
    is_unused = min_scores > max_scores
    num_windows = min_scores.shape[1]
    is_pending = ~is_unused.all(axis=1)
    batch_size = PAIRS_AT_ONCE // len(rows) + 16
    for unit_threshold in _descending_thresholds(row_norms[:, 0]):
        thresholds = unit_threshold * query_norms
        # Defer a query until its threshold is at or below the upper bound of every window it uses.
        ready = np.flatnonzero(
            is_pending & (is_unused | (thresholds[:, None] <= max_scores)).all(axis=1)
        )
        index = (
            InvertedIndex(rows, row_norms, unit_threshold)
            if len(ready) and unit_threshold > 0
            else None
        )
        for start in range(0, len(ready), batch_size):
            batch = ready[start : start + batch_size]
            pair_mask = get_eligible_mask(batch)
            if index:
                pair_mask = index.candidates(
                    queries[batch] / query_norms[batch, None], pair_mask
                )
            row_idx, batch_pos = np.nonzero(pair_mask)
            scores = _dot_products(queries, rows, batch[batch_pos], row_idx, np.int64)
            is_match = scores >= thresholds[batch[batch_pos]]
            if may_overflow:
                is_match &= (
                    abs(_dot_products(queries, rows, batch[batch_pos], row_idx, float))
                    < LARGEST_SCORE
                )
            row_idx = row_idx[is_match]
            batch_pos = batch_pos[is_match]
            scores = scores[is_match, None]
            query_idx = batch[batch_pos]
            pair_idx, window_idx = np.nonzero(
                (min_scores[query_idx] <= scores) & (scores <= max_scores[query_idx])
            )
            group_ids = batch_pos[pair_idx] * num_windows + window_idx

            match_counts = np.bincount(
                group_ids, minlength=len(batch) * num_windows
            ).reshape(-1, num_windows)
            is_exhausted = is_unused[batch] | (
                thresholds[batch, None] <= min_scores[batch]
            )
            is_pending[batch] = ~((match_counts >= count) | is_exhausted).all(axis=1)
            is_complete = ~is_pending[query_idx[pair_idx]]
            pair_idx = pair_idx[is_complete]
            window_idx = window_idx[is_complete]
            group_ids = group_ids[is_complete]
            matches = np.array(
                [
                    query_idx[pair_idx],
                    window_idx,
                    row_idx[pair_idx],
                    scores[pair_idx, 0],
                ]
            )
            yield matches[
                :, top_n_per_group(group_ids, [-matches[3], matches[2]], count)
            ]
