"""Helpers for building small test corpora. All texts are generated from random syllables."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "id id_hash text_hash digest node key keys row word words count start end length value path "
    "label features probability seed at shift offset lines runs spans bucket component found"
).split()


def random_words(seed: int, count: int, syllables: list[str] = SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def text(seed: int, count: int) -> str:
    return " ".join(random_words(seed, count))


def make_documents(
    spark: SparkSession, rows: list, id_column: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame from (id, text) pairs, or from texts with ids assigned from 0."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    columns = {
        id_column: pa.array([pair[0] for pair in pairs], pa.int64()),
        "text": pa.array([pair[1] for pair in pairs], pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def with_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    names = [
        name for name in (*COLLIDING_COLUMNS, *extra_columns) if name not in df.columns
    ]
    return df.withColumns({name: F.lit("mine") for name in names})


def assert_columns_preserved(df: DataFrame) -> None:
    assert {
        value for row in df.select(*COLLIDING_COLUMNS).collect() for value in row
    } == {"mine"}


def reference_components(
    ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    components = {node: node for node in ids}
    while unmerged_edges := [
        (a, b) for a, b in edges if components[a] != components[b]
    ]:
        for a, b in unmerged_edges:
            components[a] = components[b] = min(components[a], components[b])
    return components
