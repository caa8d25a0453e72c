"""Exact nearest neighbours by cosine similarity.

Scores are matrix products inside tasks, and only each probe's best few ever become rows. An
index that is measured to be small is broadcast, so the probes are not shuffled at all. A larger
one is cut into cells around pivots. A probe searches its own cell first, and then only those that
may hold something nearer than it has found.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.vectors import to_matrix, normalize_rows
from tillroll.operators.pivots import CELL_COLUMN, Cells
from tillroll.operators.ranking import first_per_group, top_per_group
from tillroll.operators.tiles import search_in_tiles, with_shard
from tillroll.storage.scratch import as_table

VECTOR_COLUMN = "embedding"
MAX_BROADCAST_BYTES = 64 * 2**20
TILE_ROWS = 10_000
SCORES_PER_BATCH = 1_000_000
# Scores that agree to this many decimals are tied; below that they differ by float noise only.
TIE_DECIMALS = 13

# An index in memory: the entries' labels in the order in which they win ties, the distinct unit
# vectors, and each entry's row among those. Equal vectors thus score equally to the last bit.
_PreparedIndex = tuple[pa.Table, np.ndarray, np.ndarray]


def _prepare_index(entries: pa.Table, keys: list[str]) -> _PreparedIndex:
    entries = entries.sort_by([(key, "ascending") for key in keys])
    vectors = normalize_rows(to_matrix(entries[VECTOR_COLUMN]))
    return entries.drop_columns(VECTOR_COLUMN), *np.unique(
        vectors, axis=0, return_inverse=True
    )


def _search(
    probes: pa.Table, index: _PreparedIndex, count: int, one_per: str | None
) -> Iterator[pa.Table]:
    labels, vectors, vector_of_entry = index
    group = np.arange(len(labels))
    if one_per:
        group = pc.rank(labels[one_per], tiebreaker="dense").to_numpy() - 1
    step = max(1, SCORES_PER_BATCH // len(labels))
    for start in range(0, len(probes), step):
        chunk = probes.slice(start, step)
        rows = np.arange(len(chunk))
        scores = (normalize_rows(to_matrix(chunk[VECTOR_COLUMN])) @ vectors.T).take(
            vector_of_entry, axis=1
        )
        remaining = scores.round(TIE_DECIMALS)
        for rank_no in range(1, min(count, int(group.max()) + 1) + 1):
            best = remaining.argmax(axis=1)
            remaining[group == group[best, None]] = -np.inf
            found = chunk.drop_columns(VECTOR_COLUMN)
            for name in labels.column_names:
                found = found.append_column(name, labels[name].take(best))
            found = found.append_column("similarity", pa.array(scores[rows, best]))
            yield found.append_column(
                "rank_no", pa.array(np.full(len(rows), rank_no, "int32"))
            )


def find_nearest_neighbors(
    probes: DataFrame,
    index: DataFrame,
    probe_key: str,
    entry_key: list[str],
    count: int,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    tile_rows: int = TILE_ROWS,
    one_per: str | None = None,
) -> DataFrame:
    """The `count` index entries most similar to each probe.

    Both inputs hold a non-zero vector of any length in `embedding`. The result has the other
    columns of both, the cosine as `similarity`, and `rank_no` from 1. Ties go to the smallest
    `entry_key`. Of entries that agree in the column `one_per`, only the nearest counts. An empty
    index gives no rows.
    """
    schema = StructType()
    for column in [
        *probes.drop(VECTOR_COLUMN).schema,
        *index.drop(VECTOR_COLUMN).schema,
    ]:
        schema.add(column.name, column.dataType)
    schema.add("similarity", "double").add("rank_no", "integer")

    labels = [F.col(name).cast("string") for name in index.drop(VECTOR_COLUMN).columns]
    entry_bytes = 8 * F.size(VECTOR_COLUMN) + F.octet_length(F.concat_ws("", *labels))
    entries, index_bytes = index.agg(F.count("*"), F.sum(entry_bytes)).first()
    if entries == 0:
        return probes.sparkSession.createDataFrame([], schema)
    search = partial(_search, count=count, one_per=one_per)
    if index_bytes <= max_broadcast_bytes:
        return _search_broadcast(probes, index, entry_key, search, schema)

    cells = Cells.around_pivots(
        index, entry_key, VECTOR_COLUMN, math.ceil(entries / tile_rows)
    )
    sharded = with_shard(
        cells.entries, [CELL_COLUMN], entry_key, 2 * tile_rows, fewest=1
    )
    best_first = [F.bround("similarity", TIE_DECIMALS).desc(), *entry_key]

    def meet(block: pa.Table, shard: pa.Table) -> pa.Table:
        prepared = _prepare_index(shard.drop_columns(CELL_COLUMN), entry_key)
        return pa.concat_tables(search(block.drop_columns(CELL_COLUMN), prepared))

    def found_by(visitors: DataFrame) -> DataFrame:
        return search_in_tiles(
            visitors, sharded, [CELL_COLUMN], [probe_key], tile_rows, meet, schema
        )

    def best_of(finalists: DataFrame) -> DataFrame:
        if one_per:
            finalists = first_per_group(finalists, [probe_key, one_per], best_first)
        return top_per_group(finalists, [probe_key], best_first, count)

    at_home = as_table(probes.withColumn(CELL_COLUMN, cells.home(VECTOR_COLUMN)))
    nearby = as_table(best_of(found_by(at_home)))
    to_beat = nearby.filter(F.col("rank_no") == count).select(probe_key, "similarity")
    in_reach = cells.others_in_reach(
        VECTOR_COLUMN, CELL_COLUMN, F.coalesce("similarity", F.lit(-1.0))
    )
    routed = at_home.join(to_beat, probe_key, "left").select(
        *probes.columns, in_reach.alias(CELL_COLUMN)
    )
    return best_of(
        nearby.union(
            found_by(as_table(routed).withColumn(CELL_COLUMN, F.explode(CELL_COLUMN)))
        )
    )


def _search_broadcast(
    probes: DataFrame,
    index: DataFrame,
    entry_key: list[str],
    search: Callable,
    schema: StructType,
) -> DataFrame:
    shared = probes.sparkSession.sparkContext.broadcast(
        _prepare_index(index.toArrow(), entry_key)
    )

    def search_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in search(pa.table(batch), shared.value):
                yield from found.to_batches()

    return probes.mapInArrow(search_all, schema)
