"""Small array routines for the work inside tasks."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values in which every bit affects every other (SplitMix64)."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def lengths_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Zero and then the cumulative sums: the bounds of consecutive runs with these lengths."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Consecutive runs of the values as an Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Many ranges laid end to end: for each member, which range it is of, and its value."""
    owners = np.repeat(np.arange(len(starts)), lengths)
    return (
        owners,
        np.arange(len(owners)) + (starts - lengths_to_offsets(lengths)[:-1])[owners],
    )


def top_n_per_group(
    groups: np.ndarray, order: Sequence[np.ndarray], count: int
) -> np.ndarray:
    """The positions of each group's first `count` members, by ascending `order` columns."""
    ordered = np.lexsort([*reversed(order), groups])
    groups = groups[ordered]
    return ordered[np.arange(len(groups)) - np.searchsorted(groups, groups) < count]
