"""A compressed FM-index over one shard's passages, with search vectorised across passages."""

import numpy as np

LOWER_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)
OUTWARDS = np.array([[-1], [1]])
NEIGHBOURS = 32


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(self.words)
        self.ones_before = np.cumsum(popcounts, dtype=np.int32) - popcounts

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        lower_bits = self.words.take(word_idx) & LOWER_BIT_MASKS.take(positions & 63)
        return self.ones_before.take(word_idx) + np.bitwise_count(lower_bits)


class WaveletTree:
    """A symbol sequence stored as one bit vector per tree level, least significant bit first."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols >> level & 1).astype(bool)
            zeros = symbols.compress(~bits)
            ones = symbols.compress(bits)
            self.levels.append((BitVector(bits), len(zeros)))
            symbols = np.concatenate([zeros, ones])

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position, plus all smaller symbols."""
        for level, (bits, n_zeros) in enumerate(self.levels):
            n_ones = bits.rank(positions)
            positions = np.where(
                symbols & 1 << level, n_zeros + n_ones, positions - n_ones
            )
        return positions


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and the longest common prefix (LCP) array.

    Each zero terminates a passage and is treated as a unique symbol, so comparisons never cross
    passage boundaries.
    """
    size, is_end = len(text), text == 0
    rank = np.where(is_end, np.cumsum(is_end), text + is_end.sum()).astype(np.int32)
    ranks = []
    while not ranks or rank.max() < size:
        keys = rank.astype(np.int64) << 32 | np.roll(rank, -(1 << len(ranks)))
        ranks.append(rank)
        suffix_array = np.argsort(keys)
        rank = np.empty(size, np.int32)
        rank[suffix_array] = np.cumsum(np.diff(keys[suffix_array], prepend=-1) != 0)
    lcp = np.zeros(size - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (
            rank.take(suffix_array[:-1] + lcp) == rank.take(suffix_array[1:] + lcp)
        ) << level
    return suffix_array, lcp


class FmIndex:
    """An FM-index that detects repeated substrings without storing the text.

    `text` contains passages of positive symbols, each terminated by a zero. `is_duplicate` marks
    the positions of passages that represent several identical copies.
    """

    def __init__(self, text: np.ndarray, is_duplicate: np.ndarray):
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self.everything = np.array([[0], [len(text)]], np.int32)
        self.transform = WaveletTree(text[suffix_array - 1])
        self.copied = BitVector(is_duplicate[suffix_array])
        self.common = np.pad(lcp, 1).astype(np.min_scalar_type(lcp.max(initial=0)))

    def occurs_twice(self, ranges: np.ndarray) -> np.ndarray:
        """Return whether each suffix array range represents at least two occurrences."""
        weighted = ranges + self.copied.rank(ranges)
        return weighted[1] - weighted[0] > 1

    def matching_statistics(self, text: np.ndarray, min_length: int) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each position.

        Lengths below `min_length` may be underestimated. Each passage is searched backwards from
        its end. A match that cannot be extended is truncated to the longest prefix it shares with
        suffixes outside its range.
        """
        lengths = np.zeros(len(text), np.int32)
        end = np.flatnonzero(text == 0)
        passage_start = np.concatenate([[0], end[:-1] + 1])
        start = end.copy()
        ranges = self.everything.repeat(len(end), axis=1)
        while len(end):
            extended = self.transform.sorted_rank(text[start - 1], ranges)
            failed = np.flatnonzero(~self.occurs_twice(extended))
            parent_lcp, is_resolved, extended[:, failed] = self._enclosing(
                ranges[:, failed]
            )
            end[failed] = np.minimum(start[failed] + parent_lcp, end[failed] - 1)
            resume_pos = np.where(is_resolved, start[failed], end[failed])
            start -= 1
            start[failed] = resume_pos
            lengths[start] = np.maximum(lengths[start], end - start)
            active = (start > passage_start) & (end - passage_start >= min_length)
            passage_start = passage_start[active]
            start = start[active]
            end = end[active]
            ranges = extended[:, active]
        return lengths

    def _enclosing(
        self, ranges: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find each range's parent LCP interval; return its LCP, `is_resolved` and its bounds.

        An interval that extends beyond the `NEIGHBOURS` entries scanned on either side is
        unresolved and must be searched for from scratch.
        """
        parent_lcp = self.common[ranges].max(axis=0)
        scan_positions = ranges[..., None] + OUTWARDS[..., None] * np.arange(NEIGHBOURS)
        is_boundary = (
            self.common.take(scan_positions, mode="clip") < parent_lcp[:, None]
        )
        is_resolved = is_boundary.any(axis=2).all(axis=0)
        parent_ranges = ranges + OUTWARDS * is_boundary.argmax(axis=2)
        return (
            parent_lcp,
            is_resolved,
            np.where(is_resolved, parent_ranges, self.everything),
        )
