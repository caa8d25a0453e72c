"""Encode brand texts as unit vectors using a pluggable encoder."""

import unicodedata
import zlib
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import is_non_empty
from tillroll.functions.vectors import EMBEDDING_SIZE, from_matrix, normalize_rows
from tillroll.operators.joins import spread

# Maps texts to a matrix with one row per text. Rows may have any non-zero norm.
Encoder = Callable[[Sequence[str]], np.ndarray]


def _spelling_features(text: str) -> Iterator[tuple[str, float]]:
    """Yield weighted features robust to receipt truncation and dropped vowels or accents."""
    letters = "".join(filter(str.isalnum, unicodedata.normalize("NFKD", text))) or text
    consonants = "".join(letter for letter in letters if letter not in "aeiou")
    for first, second in pairwise(f"^{letters}$"):
        yield f"letters {first}{second}", 1.0
    for first, second in pairwise(f"^{consonants}$"):
        yield f"consonants {first}{second}", 1.2
    for prefix_length in (3, 4, 5):
        yield f"start {letters[:prefix_length]}", 0.8


def spelling_encoder() -> Encoder:
    """Return the default encoder, which hashes spelling features and needs no model or training."""

    def encode(texts: Sequence[str]) -> np.ndarray:
        vectors = np.zeros((len(texts), EMBEDDING_SIZE))
        for vector, text in zip(vectors, texts, strict=True):
            for feature, weight in _spelling_features(text):
                vector[zlib.crc32(feature.encode()) % EMBEDDING_SIZE] += weight
        return vectors

    return encode


def texts_to_encode(
    raw_lines: DataFrame, brand_master: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return each distinct lowercase `brand_text` with an `is_canonical` flag."""
    texts = (
        brand_master.select("master_brand", F.lit(True))
        .union(aliases.select("alias_string", F.lit(False)))
        .union(raw_lines.select("normalized_brand", F.lit(False)))
        .toDF("text", "is_canonical")
    )
    return (
        texts.groupBy(F.trim(F.lower("text")).alias("brand_text"))
        .agg(F.max("is_canonical").alias("is_canonical"))
        .filter(is_non_empty("brand_text"))
    )


def encode(
    texts: DataFrame, load_encoder: Callable[[], Encoder] = spelling_encoder
) -> DataFrame:
    """Add the unit-length `embedding` of each `brand_text`.

    `load_encoder` is called once per task, so a large model is loaded on the executors
    rather than serialized with the job.
    """

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = load_encoder()
        for batch in batches:
            vectors = np.asarray(encoder(batch.to_pylist()), dtype=np.float64)
            if vectors.shape != (len(batch), EMBEDDING_SIZE):
                raise ValueError(
                    f"the encoder must give {EMBEDDING_SIZE} values for each text"
                )
            if not (np.isfinite(vectors).all() and vectors.any(axis=1).all()):
                raise ValueError("the encoder gave a vector that is zero or not finite")
            yield from_matrix(normalize_rows(vectors))

    embedding_udf = F.arrow_udf(encode_batches, "array<double>")
    return spread(texts, "brand_text").withColumn(
        "embedding", embedding_udf("brand_text")
    )


def with_vectors(df: DataFrame, text_column: str, vectors: DataFrame) -> DataFrame:
    """Set `embedding` by looking up `text_column` in the vectors produced by `encode`."""
    embeddings = vectors.select(F.col("brand_text").alias("encoded_text"), "embedding")
    join_condition = F.trim(F.lower(text_column)) == F.col("encoded_text")
    return (
        df.drop("embedding")
        .join(embeddings, join_condition, "left")
        .drop("encoded_text")
    )
