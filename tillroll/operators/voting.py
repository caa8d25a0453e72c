"""Aggregate category votes from each item's features without materializing a row per vote.

A frequent feature (`clue`) occurs in a fraction of all items and votes for nearly every category,
so a plain join produces roughly items x categories rows. Instead, the votes of the most frequent
features are broadcast to the executors. The remaining votes are joined to their items as arrays,
and each item's votes are summed locally within its partition.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import spread
from tillroll.storage.scratch import as_table

# Maximum number of votes to broadcast, at eight bytes each. Does not affect results.
MAX_BROADCAST_VOTES = 8_000_000
# Approximate number of (item, category) pairs that a task aggregates at a time.
TALLY_CELLS = 2**17
# A packed vote holds the vote in its low bits and the category index in its high bits.
VOTE_BITS = 32


def select_top_categories(
    features: DataFrame,
    votes: DataFrame,
    item_col: str,
    broadcast_limit: int = MAX_BROADCAST_VOTES,
) -> DataFrame:
    """Return each item's top `category`, its `votes` and `all_votes`, breaking ties by name.

    `features` has one row per `item_col` and `clue`, and is scanned twice. `votes` has one integer
    `vote` in [0, 2**32) per `clue` and `category`. Items with no known feature are omitted.
    """
    names = sorted(name for (name,) in votes.select("category").distinct().collect())
    names = pa.array(names, pa.string())
    ballots = as_table(_build_ballots(features, votes, names))
    is_broadcast = F.col("level") > _find_broadcast_cutoff(ballots, broadcast_limit)
    feature_votes = ballots.select(
        "clue",
        F.when(is_broadcast, F.col("clue_no")).alias("shared"),
        F.when(~is_broadcast, F.col("ballot")).alias("own"),
    )
    # Use a sort-merge join: the vote arrays' size on disk is a poor estimate of their memory use.
    items = (
        spread(features.join(feature_votes.hint("merge"), "clue"), item_col)
        .groupBy(item_col)
        .agg(
            F.collect_list("shared").alias("shared"),
            F.flatten(F.collect_list("own")).alias("own"),
        )
    )
    broadcast_votes = ballots.filter(is_broadcast).select("clue_no", "ballot").toArrow()
    return _tally_votes(items, item_col, broadcast_votes.sort_by("clue_no"), names)


def _build_ballots(features: DataFrame, votes: DataFrame, names: pa.Array) -> DataFrame:
    """Return each used feature's `clue_no`, packed votes (`ballot`) and log-frequency `level`."""
    category_index = pa.table({"category": names, "place": np.arange(len(names))})
    packed = F.shiftleft("place", VOTE_BITS) + F.col("vote")
    levels = features.groupBy("clue").agg(
        F.floor(4 * F.log2(F.count("*"))).alias("level")
    )
    return (
        votes.join(votes.sparkSession.createDataFrame(category_index), "category")
        .groupBy("clue")
        .agg(F.collect_list(packed).alias("ballot"))
        .join(levels, "clue")
        .withColumn("clue_no", F.monotonically_increasing_id())
    )


def _find_broadcast_cutoff(ballots: DataFrame, capacity: int) -> int:
    """Return the frequency level above which all votes fit within `capacity`.

    Features that occur in only one item are never worth broadcasting.
    """
    sizes = ballots.groupBy("level").agg(F.sum(F.size("ballot"))).collect()
    for level, size in sorted(sizes, reverse=True):
        capacity -= size
        if capacity < 0:
            return level
    return 0


def _tally_votes(
    items: DataFrame, item_col: str, broadcast_votes: pa.Table, names: pa.Array
) -> DataFrame:
    lookup = (
        broadcast_votes["clue_no"].to_numpy(),
        broadcast_votes["ballot"].combine_chunks(),
    )
    lookup = items.sparkSession.sparkContext.broadcast(lookup)
    width = max(len(names), 1)
    chunk_size = max(TALLY_CELLS // width, 1)

    def aggregate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        feature_ids, broadcast_ballots = lookup.value
        row_offsets = np.arange(len(batch)) * width
        totals = np.zeros(len(batch) * width, np.int64)
        matched = broadcast_ballots.take(
            np.searchsorted(feature_ids, batch["shared"].flatten().to_numpy())
        )
        matched_offsets = np.repeat(
            row_offsets, batch["shared"].value_lengths().to_numpy()
        )
        for offsets, ballots in (row_offsets, batch["own"]), (matched_offsets, matched):
            packed = ballots.flatten().to_numpy()
            indices = np.repeat(offsets, ballots.value_lengths().to_numpy()) + (
                packed >> VOTE_BITS
            )
            np.add.at(totals, indices, packed & (2**VOTE_BITS - 1))
        totals = totals.reshape(-1, width)
        columns = [
            batch[item_col],
            names.take(totals.argmax(1)),
            totals.max(1),
            totals.sum(1),
        ]
        return pa.record_batch(columns, [item_col, "category", "votes", "all_votes"])

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                yield aggregate_batch(batch.slice(start, chunk_size))

    key_ddl = f"{item_col} {dict(items.dtypes)[item_col]}"
    return items.mapInArrow(
        aggregate_partition, f"{key_ddl}, category string, votes long, all_votes long"
    )
