"""A string similarity join on the Ratcliff-Obershelp ratio, with no false negatives.

The ratio of two strings is 2M/T, where M is the number of characters in matching blocks and T is
the combined length. Blocks are separated by at least one of the T - 2M unmatched characters. Padded
at both ends, the strings therefore share at least 3M - T + 1 bigrams at nearly the same positions.

Candidates are generated by prefix filtering. For each feasible entry length, a query's bigrams are
ranked by how many entries contain them at a compatible position. If the pair must share k bigrams,
the k - 2 most frequent can be dropped. The rest are equi-joined on bigram, length and position.
Only the few pairs that match twice and pass an edit-distance bound are scored in Python.
"""

from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import spread

# Prevents floating-point error from excluding a pair that lies exactly on a bound.
FLOAT_TOLERANCE = 1e-9


def _compute_overlap_ratios(left: pd.Series, right: pd.Series) -> pd.Series:
    pairs = zip(left, right, strict=True)
    return pd.Series(
        [SequenceMatcher(None, *pair, autojunk=False).ratio() for pair in pairs]
    )


def overlap_ratio(left: str, right: str) -> Column:
    """Return the ratio of two string columns. It is asymmetric: ties favour the start of `left`."""
    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for a filter on its result.
    return F.pandas_udf(_compute_overlap_ratios, "double").asNondeterministic()(
        left, right
    )


def _explode_bigrams(df: DataFrame, text_col: str, position_col: str) -> DataFrame:
    chars = F.split(text_col, "")
    padding = F.array(F.lit(""))
    bigrams = F.arrays_zip(
        F.concat(padding, chars).alias("first"),
        F.concat(chars, padding).alias("second"),
    )
    exploded_df = df.select("*", F.posexplode(bigrams).alias(position_col, "_bigram"))
    return exploded_df.withColumn(
        "_bigram", F.concat_ws("|", "_bigram.first", "_bigram.second")
    )


def overlap_join(
    queries: DataFrame,
    entries: DataFrame,
    blocking_key: str,
    query_col: str,
    entry_col: str,
    min_ratio: float,
    observation: Observation | None = None,
) -> DataFrame:
    """Return the distinct string pairs per blocking key whose ratio is at least `min_ratio`.

    `queries` has the columns `blocking_key` and `query_col`, `entries` has `blocking_key` and
    `entry_col`, and the result has all three plus `ratio`. Empty strings never match. If given,
    `observation` records the row count of the candidate join as `join_rows`.
    """
    if not 2 / 3 <= min_ratio <= 1:
        raise ValueError(
            "below a ratio of 2/3, similar texts need not share any bigram"
        )
    queries = (
        queries.select(blocking_key, query_col).where(F.col(query_col) != "").distinct()
    )
    entries = (
        entries.select(blocking_key, entry_col).where(F.col(entry_col) != "").distinct()
    )
    query_length = F.col("_probe_length")
    entry_length = F.col("_entry_length")
    queries = queries.withColumn("_probe_length", F.length(query_col))
    postings = _explode_bigrams(
        entries.withColumn("_entry_length", F.length(entry_col)), entry_col, "_entry_at"
    )

    total_length = query_length + entry_length
    min_matched_chars = F.ceil(min_ratio * total_length / 2 - FLOAT_TOLERANCE)
    query_slack = query_length - min_matched_chars
    entry_slack = entry_length - min_matched_chars
    offset = F.col("_probe_at") - F.col("_entry_at")
    min_shared_bigrams = 3 * min_matched_chars - total_length + 1
    required_hits = F.least(min_shared_bigrams, F.lit(2))

    # Each bigram has one count per entry length and position, regardless of the number of entries.
    position_keys = ["_entry_length", "_entry_at"]
    bigram_counts = (
        postings.groupBy(blocking_key, "_bigram", *position_keys)
        .count()
        .groupBy(blocking_key, "_bigram")
    )
    bigram_counts = bigram_counts.agg(
        F.collect_list(F.struct(*position_keys, "count")).alias("_slots")
    )
    group_keys = [blocking_key, query_col, "_probe_length", "_entry_length"]
    frequency_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("_entries"), "_probe_at"
    )
    rare_bigrams = (
        _explode_bigrams(queries, query_col, "_probe_at")
        .join(bigram_counts, [blocking_key, "_bigram"])
        .select(
            blocking_key,
            query_col,
            query_length,
            "_probe_at",
            "_bigram",
            F.inline("_slots"),
        )
        .where(
            (F.least(query_slack, entry_slack) >= 0)
            & offset.between(-entry_slack, query_slack)
        )
        .transform(spread, blocking_key, query_col)
        .groupBy(*group_keys, "_probe_at", "_bigram")
        .agg(
            F.sum("count").alias("_entries"),
            F.collect_list("_entry_at").alias("_places"),
        )
        .withColumn("_commonness", F.row_number().over(frequency_window))
        .where(F.col("_commonness") > min_shared_bigrams - required_hits)
        .withColumn("_entry_at", F.explode("_places"))
    )
    bigram_hits = rare_bigrams.join(postings, [blocking_key, "_bigram", *position_keys])
    if observation:
        bigram_hits = bigram_hits.observe(observation, F.count("*").alias("join_rows"))
    within_edit_distance = (
        F.levenshtein(query_col, entry_col) <= query_slack + entry_slack
    )
    candidates = (
        bigram_hits.groupBy(*group_keys, entry_col)
        .count()
        .where(F.when(F.col("count") >= required_hits, within_edit_distance))
        .select(blocking_key, query_col, entry_col)
    )
    scored_df = candidates.withColumn("ratio", overlap_ratio(query_col, entry_col))
    return scored_df.where(F.col("ratio") >= min_ratio)
