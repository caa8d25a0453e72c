"""Word tokenization, as column expressions and for whole Arrow batches inside tasks."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions import ColumnOrName, as_column, let
from tillroll.functions.text import or_empty
from tillroll.llm.arrays import lengths_to_offsets, splitmix64

SPANS_TYPE = "array<struct<start:int, end:int>>"


def extract_matches(text: ColumnOrName, pattern: str) -> Column:
    """Return all regex matches, or an empty array for null text."""
    return F.regexp_extract_all(or_empty(text), F.lit(pattern), 0)


def words(text: ColumnOrName) -> Column:
    """Split text into words on ASCII whitespace, without normalizing them."""
    return extract_matches(text, r"\S+")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    text, lowered = as_column(text), F.lower(text)
    # `translate` is slow and only needed when `lower` may have changed a non-ASCII letter.
    can_use_lower = (F.octet_length(text) == F.length(text)) | (lowered == text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(can_use_lower, lowered).otherwise(translated)


def letter_words(text: ColumnOrName) -> Column:
    """Extract lowercased sequences of letters, including their combining marks."""
    return extract_matches(F.lower(text), r"\p{L}[\p{L}\p{M}]*")


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent word spans into a sorted `SPANS_TYPE` array."""

    def merge(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda pos, i: (i == 0) | (F.get(ends, i - 1) < pos)
        )
        merged_ends = F.filter(
            ends, lambda pos, i: F.coalesce(pos < F.get(starts, i + 1), F.lit(True))
        )
        return F.arrays_zip(merged_starts, merged_ends).cast(SPANS_TYPE)

    sorted_bounds = F.array(F.sort_array(spans["start"]), F.sort_array(spans["end"]))
    return let(sorted_bounds, lambda bounds: merge(bounds[0], bounds[1]))


class WordBatch:
    """The `words` of a batch of texts, flattened and dictionary-encoded.

    `codes` holds each word's vocabulary index. Text i spans `codes[bounds[i]:bounds[i + 1]]`.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        is_word = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.bounds = lengths_to_offsets(np.asarray(is_word))[tokens.offsets.to_numpy()]

    def remaining(self) -> np.ndarray:
        """Return the number of words from each position (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.codes)
        )

    def gram_hashes(self, n: int) -> np.ndarray:
        """Return a 64-bit hash of the n-gram at each position, truncated at the end of its text."""
        vocab_bytes = np.asarray(self.vocabulary.cast(pa.large_binary()))
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        padded = np.concatenate([word_hashes[self.codes], np.zeros(n, np.uint64)])
        remaining = self.remaining()
        hashes = np.zeros(len(remaining), np.uint64)
        for offset in range(n):
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            np.add(
                hashes,
                padded[offset : offset - n],
                out=hashes,
                where=remaining > offset,
            )
        return splitmix64(hashes)
