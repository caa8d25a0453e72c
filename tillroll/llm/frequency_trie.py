"""A trie over letter-group frequency vectors, for finding word pairs at edit distance 1.

A single edit increments at most one count and decrements at most one. A search may therefore
deviate from its own path once for a surplus and once for a deficit. Each pair is searched only in
the direction whose first difference is a surplus, so it is visited once.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillroll.llm.arrays import expand_ranges, lengths_to_offsets, splitmix64

# How much of its edit budget a search has spent.
NOTHING, SURPLUS, BOTH = range(3)
STATES_AT_ONCE = 1 << 15
PAIRS_AT_ONCE = 1 << 19


class PackedWords:
    """Words stored as one contiguous array of code points."""

    def __init__(self, words: pa.Array | pa.ChunkedArray):
        texts = np.asarray(words)
        self.points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = lengths_to_offsets(self.lengths)[:-1]

    def shared_ends(
        self, first: np.ndarray, second: np.ndarray, from_end: bool
    ) -> np.ndarray:
        """Return each word pair's common prefix length, or common suffix length if `from_end`."""
        offsets = self.starts + from_end * (self.lengths - 1)
        left, right = offsets[first], offsets[second]
        limits = np.minimum(self.lengths[first], self.lengths[second])
        match_lengths = np.zeros_like(first)
        active, n_matched = np.flatnonzero(limits), 0
        while len(active):
            step = -n_matched if from_end else n_matched
            active = active[
                self.points[left[active] + step] == self.points[right[active] + step]
            ]
            match_lengths[active] = n_matched = n_matched + 1
            active = active[limits[active] > n_matched]
        return match_lengths


class _AffixHashes:
    """Hashes of word prefixes or suffixes of any length."""

    def __init__(self, words: PackedWords, from_end: bool):
        _, positions = expand_ranges(-words.lengths * from_end, words.lengths)
        char_hashes = splitmix64(positions.astype(np.uint64) << 21 | words.points)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(char_hashes)])
        self.edges = words.starts + from_end * words.lengths
        self.step = -1 if from_end else 1

    def __call__(self, word: np.ndarray, affix_lengths: np.ndarray) -> np.ndarray:
        offsets = self.edges[word]
        return self.sums[offsets + self.step * affix_lengths] - self.sums[offsets]


@dataclass(frozen=True)
class LetterGroups:
    """Maps letters to `size` groups. Letters not in `group_of` use their code point mod `size`."""

    size: int
    group_of: dict[int, int]

    @classmethod
    def balanced(
        cls, size: int, letter_counts: Sequence[tuple[str, int]]
    ) -> "LetterGroups":
        """Greedily assign letters, given most frequent first, to balance the group frequencies."""
        loads, group_of = [0] * size, {}
        for letter, count in letter_counts:
            group_of[ord(letter)] = least_loaded = loads.index(min(loads))
            loads[least_loaded] += count
        return cls(size, group_of)

    def counts(self, words: PackedWords) -> np.ndarray:
        """Return each word's frequency vector: its letter count per group."""
        lookup = (
            np.arange(max([words.points.max(initial=0), *self.group_of]) + 1)
            % self.size
        )
        lookup[list(self.group_of)] = list(self.group_of.values())
        n_cells = len(words.lengths) * self.size
        row_offsets = np.repeat(np.arange(0, n_cells, self.size), words.lengths)
        return np.bincount(
            row_offsets + lookup[words.points], minlength=n_cells
        ).reshape(-1, self.size)


class FrequencyTrie:
    """Subtrees with numbered `roots`, where each word's `counts` form the path to its leaf.

    Each level is a sorted array of node keys, which pack the parent's index and the edge's count.
    """

    def __init__(self, roots: np.ndarray, counts: np.ndarray):
        self.levels, self.leaves = [], roots
        for column in counts.T:
            keys, self.leaves = np.unique(
                (self.leaves << 32) + column, return_inverse=True
            )
            self.levels.append(np.append(keys, np.iinfo(np.int64).max))

    def search(
        self, roots: np.ndarray, counts: np.ndarray, spent: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Search depth first, yielding batches of (word, leaf reached, edit budget spent)."""
        stack = [(0, np.arange(len(roots)), roots, spent)]
        columns = counts.T.copy()
        while stack:
            depth, word, node, spent = stack.pop()
            if len(word) > STATES_AT_ONCE:
                halves = (np.array_split(values, 2) for values in (word, node, spent))
                stack.extend((depth, *half) for half in zip(*halves, strict=True))
            elif depth == len(self.levels):
                yield word, node, spent
            elif len(word):
                keys = self.levels[depth]
                query_key = (node << 32) + columns[depth][word]
                pos = np.searchsorted(keys, query_key)
                has_exact = keys[pos] == query_key
                has_surplus = (spent == NOTHING) & (
                    keys[pos + has_exact] == query_key + 1
                )
                has_deficit = (spent == SURPLUS) & (keys[pos - 1] == query_key - 1)
                deviates = has_surplus | has_deficit
                sibling = np.where(has_surplus, pos + has_exact, pos - 1)
                word, node = np.append(word[has_exact], word[deviates]), np.append(
                    pos[has_exact], sibling[deviates]
                )
                stack.append(
                    (
                        depth + 1,
                        word,
                        node,
                        np.append(spent[has_exact], spent[deviates] + 1),
                    )
                )


def find_one_edit_pairs(
    words: PackedWords, roots: np.ndarray, counts: np.ndarray, spent: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the word pairs at edit distance 1, as two-row arrays of word indices.

    Each word searches the subtree at its root, with `counts` giving the remaining levels. Only
    words that `spent` no edit budget to reach a subtree are indexed in it.

    A word within one edit of a word in a leaf must share its first or last half. Only those
    candidates are compared letter by letter, avoiding an all-pairs comparison in a leaf of anagrams.
    """
    indexed = np.flatnonzero(spent == NOTHING)
    trie = FrequencyTrie(roots[indexed], counts[indexed])
    half_lengths = np.zeros(len(roots), np.int64)
    half_lengths[trie.leaves] = words.lengths[indexed] // 2
    affix_indexes = []
    for from_end in (False, True):
        hashes = _AffixHashes(words, from_end)
        keys = (
            hashes(indexed, half_lengths[trie.leaves]) >> 24
            | trie.leaves.astype(np.uint64) << 40
        )
        affix_indexes.append(
            (from_end, hashes, np.sort(keys), indexed[np.argsort(keys)])
        )

    for word, leaf, cost in trie.search(roots, counts, spent):
        for from_end, hashes, keys, word_ids in affix_indexes:
            query_keys = (
                hashes(word, half_lengths[leaf]) >> 24 | leaf.astype(np.uint64) << 40
            )
            starts = np.searchsorted(keys, query_keys)
            sizes = np.searchsorted(keys, query_keys, side="right") - starts
            split_points = (
                np.flatnonzero(np.diff(np.cumsum(sizes) // PAIRS_AT_ONCE)) + 1
            )
            for batch in np.split(np.arange(len(word)), split_points):
                query_idx, positions = expand_ranges(starts[batch], sizes[batch])
                query_idx, second = batch[query_idx], word_ids[positions]
                pair_mask = (cost[query_idx] != NOTHING) | (word[query_idx] < second)
                query_idx, first, second = (
                    query_idx[pair_mask],
                    word[query_idx[pair_mask]],
                    second[pair_mask],
                )
                prefix, suffix = (
                    words.shared_ends(first, second, end) for end in (False, True)
                )
                max_length = np.maximum(words.lengths[first], words.lengths[second])
                is_canonical_affix = (
                    prefix < half_lengths[leaf[query_idx]]
                ) == from_end
                yield np.array([first, second])[
                    :, is_canonical_affix & (prefix + suffix >= max_length - 1)
                ]
