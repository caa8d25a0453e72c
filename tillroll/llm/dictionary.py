"""Measure how much of a string is covered by dictionary words, for a dictionary of any size.

The words are hash-partitioned by prefix. A string probes only the partitions of the prefixes it
contains, so the cost per string does not grow with the dictionary.
"""

import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.steps import stored
from tillroll.llm.words import extract_matches, merge_spans
from tillroll.operators.tiles import search_in_tiles, with_shard

# Shorter words occur by chance in random strings, so they carry no signal.
MIN_WORD_LENGTH = 4
PART_WORDS = 100_000
SPAN_FIELDS = {"digest": pa.int64(), "start": pa.int32(), "end": pa.int32()}


def corpus_dictionary(documents: DataFrame) -> DataFrame:
    """Extract each distinct lowercased `word`: a run of letters not adjacent to a digit."""
    word_pattern = rf"(?<![\p{{L}}\p{{N}}])\p{{L}}{{{MIN_WORD_LENGTH},}}+(?!\p{{N}})"
    words = documents.select(
        F.explode(extract_matches(F.lower("text"), word_pattern)).alias("word")
    )
    return stored(words.distinct())


def _find_word_spans(strings: pa.Table, dictionary: pa.Table) -> pa.Table:
    """Find the longest match from this dictionary partition at each position of each string."""
    words = set(dictionary["word"].to_pylist())
    lengths_by_prefix = defaultdict(set)
    spans = []
    for word in words:
        lengths_by_prefix[word[:MIN_WORD_LENGTH]].add(len(word))
    for digest, text in zip(
        *strings.select(["digest", "text"]).to_pydict().values(), strict=True
    ):
        for start in range(len(text)):
            max_length = len(text) - max(start, 1)
            lengths = (
                n
                for n in lengths_by_prefix.get(
                    text[start : start + MIN_WORD_LENGTH], ()
                )
                if n <= max_length
            )
            if longest := max(
                (n for n in lengths if text[start : start + n] in words), default=0
            ):
                spans.append((digest, start, start + longest))
    return pa.Table.from_struct_array(pa.array(spans, pa.struct(SPAN_FIELDS)))


def covered_lengths(values: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count the code points of each `value` covered by any dictionary `word`, ignoring case.

    Returns the count as `covered`, keyed by the value's hash `digest`; values with no match are
    omitted. A match on the entire value is ignored, since a dictionary built from the same texts
    would contain it.
    """
    words = (
        dictionary.filter(F.length("word") >= MIN_WORD_LENGTH)
        .select(F.lower("word"))
        .toDF("word")
    )
    num_partitions = max(math.ceil(dictionary.count() / PART_WORDS), 1)

    def get_partition_id(word: Column) -> Column:
        return F.pmod(
            F.hash(F.left(word, F.lit(MIN_WORD_LENGTH))), F.lit(num_partitions)
        )

    prefixes = F.regexp_extract_all(
        "text", F.lit(rf"(?=(\p{{L}}{{{MIN_WORD_LENGTH}}}))")
    )
    strings = values.select(
        F.xxhash64("value").alias("digest"), F.lower("value").alias("text")
    )
    probe_partition = F.explode(
        F.array_distinct(F.transform(prefixes, get_partition_id))
    )
    words = words.withColumn("part", get_partition_id(F.col("word")))
    spans = search_in_tiles(
        stored(strings.distinct()).withColumn("part", probe_partition),
        with_shard(words, ["part"], ["word"], 2 * PART_WORDS, fewest=1),
        scope=["part"],
        probe_key=["digest"],
        block_rows=PART_WORDS,
        search=_find_word_spans,
        schema="digest long, start int, end int",
    )
    merged = merge_spans(F.collect_list(F.struct("start", "end")))
    covered = F.aggregate(
        merged, F.lit(0), lambda total, span: total + span["end"] - span["start"]
    )
    return spans.groupBy("digest").agg(covered.alias("covered"))
