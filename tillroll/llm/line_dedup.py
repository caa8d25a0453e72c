"""Remove boilerplate lines using an index that supports document inserts and deletes.

The index stores the exact document frequency of each line. Common lines are also stored in one
cuckoo filter per shard, so cleaning only looks up counts for the few lines that match a filter.
Deleting documents decrements the counts and removes lines from the filters, after which the index
behaves as if those documents had never been inserted.

A line's key is the line with surrounding ASCII whitespace stripped and A-Z lowercased. Blank lines
have no key and are never dropped.
"""

from collections.abc import Iterator
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import let
from tillroll.functions.numbers import or_zero
from tillroll.functions.text import or_empty
from tillroll.llm.cuckoo import CuckooFilter, FilterFullError
from tillroll.llm.steps import (
    DOCUMENT_KEY,
    make_arrow_udf,
    document_key,
    stored,
    with_document_results,
)
from tillroll.session import get_parallelism
from tillroll.storage import files, scratch

TABLES = {
    "documents": "id_hash long, text_hash long, keys array<binary>, change long",
    "counts": "key binary, change long",
    "filters": "shard int, filter binary",
}
MAX_UPDATES = 32


def _hash_lines(texts: pa.Array) -> pa.Array:
    """Return a 128-bit hash of each normalized line in each text, or null for blank lines."""
    lowercased = map(
        bytes.lower, texts.fill_null("").cast(pa.large_binary()).to_pylist()
    )
    keys = (map(bytes.strip, text.split(b"\n")) for text in lowercased)
    hashes = [
        [xxhash.xxh3_128_digest(key) if key else None for key in lines]
        for lines in keys
    ]
    return pa.array(hashes, pa.list_(pa.binary()))


def _keys_to_uint64(keys: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(np.asarray(keys)), "<u8").reshape(-1, 2)


def _update_filter(shard: tuple, crossings: pa.Table, current: pa.Table) -> pa.Table:
    """Apply threshold crossings to a shard's cuckoo filter, returning a null filter on overflow."""
    keys = _keys_to_uint64(crossings["key"])
    is_common = np.asarray(crossings["is_common"], bool)
    if not len(current):
        serialized = CuckooFilter.of(keys).pack()
    else:
        cuckoo_filter = CuckooFilter(current["filter"][0].as_py())
        cuckoo_filter.delete(keys[~is_common])
        try:
            cuckoo_filter.insert(keys[is_common])
            serialized = cuckoo_filter.pack()
        except FilterFullError:
            serialized = None
    return pa.table(
        {"shard": pa.array(shard), "filter": pa.array([serialized], pa.binary())}
    )


def _probe_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield keys that may be in their shard's filter. The filter row, if any, must precede them."""
    loaded_shard, cuckoo_filter = None, None
    for batch in batches:
        shards = batch["shard"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(shards, prepend=-1)), len(shards)]
        ):
            if (serialized := batch["filter"][start].as_py()) is not None:
                loaded_shard = shards[start]
                cuckoo_filter = CuckooFilter(serialized)
            if shards[start] == loaded_shard:
                keys = batch["key"][start:end].drop_null()
                yield pa.record_batch(
                    {
                        "key": keys.filter(
                            cuckoo_filter.may_contain(_keys_to_uint64(keys))
                        )
                    }
                )


def _sum_changes(counts: DataFrame) -> DataFrame:
    return counts.groupBy("key").agg(F.sum("change").alias("change"))


def _get_live_documents(changes: DataFrame) -> DataFrame:
    """Return the documents with more inserts than deletes."""
    net_changes = changes.groupBy(*DOCUMENT_KEY).agg(
        F.any_value("keys").alias("keys"), F.sum("change").alias("change")
    )
    return net_changes.filter("change > 0")


class LineIndex:
    """An incremental index of the document frequency of each line, stored under `folder`.

    A line is common if it appears in at least `min_documents` documents. Each update writes a
    folder with its documents, its count deltas and the filters. It is committed only once the
    filters are written, so an interrupted update leaves the index unchanged. Updates are compacted
    into one when there are more than `MAX_UPDATES`. They must not run concurrently. Each
    combination of `min_documents` and `shards` identifies a separate index.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int = 10,
        shards: int = 256,
    ):
        self.spark = spark
        self.folder = f"{folder}/min-{min_documents}-shards-{shards}"
        self.min_documents = min_documents
        self._shard = (
            F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard")
        )

    def insert(self, documents: DataFrame) -> None:
        """Index the lines of new documents, skipping any id and text pair already indexed."""
        keys = F.array_distinct(F.array_compact("keys")).alias("keys")
        incoming_docs = (
            self._with_keys(documents)
            .select(*DOCUMENT_KEY, keys)
            .dropDuplicates(DOCUMENT_KEY)
        )
        existing_docs = self._held(documents).select(*DOCUMENT_KEY)
        self._apply(
            incoming_docs.join(existing_docs, DOCUMENT_KEY, "left_anti"), change=1
        )

    def delete(self, documents: DataFrame) -> None:
        """Remove documents by `doc_id`, ignoring unknown ids. Their texts are not required."""
        self._apply(self._held(documents), change=-1)

    def compact(self) -> None:
        """Merge all updates into one `-full` snapshot folder that excludes deleted documents.

        Earlier folders are never read again and may be expired.
        """
        if len(prior_updates := self._updates()) < 2:
            return
        update_path = f"{self._next_folder(prior_updates)}-full"
        self._write(
            "documents",
            update_path,
            _get_live_documents(self._read("documents", prior_updates)),
        )
        self._write(
            "counts",
            update_path,
            _sum_changes(self._read("counts", prior_updates)).filter("change > 0"),
        )
        self._write("filters", update_path, self._read("filters", prior_updates[-1:]))

    def clean(self, documents: DataFrame) -> DataFrame:
        """Remove common lines from each row and add `n_lines` (before removal) and `n_dropped`.

        The documents need not be in the index, and the index is not modified.
        """
        exploded_keys = F.posexplode("keys").alias("line", "key")
        lines = stored(
            self._with_keys(documents).select(*DOCUMENT_KEY, exploded_keys).dropna()
        )
        candidate_keys = (
            lines.select("key", self._shard)
            .distinct()
            .unionByName(
                self._read("filters", self._updates()[-1:]), allowMissingColumns=True
            )
            .repartition("shard")
            .sortWithinPartitions("shard", F.col("filter").isNull())
            .mapInArrow(_probe_filters, "key binary")
        )
        counts = self._read("counts", self._updates()).join(
            stored(candidate_keys), "key", "left_semi"
        )
        lines_to_drop = (
            lines.join(stored(self._common(counts)), "key", "left_semi")
            .groupBy(*DOCUMENT_KEY)
            .agg(F.collect_set("line").alias("lines"))
        )
        return with_document_results(
            documents, stored(lines_to_drop), _line_removal_columns
        )

    def _with_keys(self, documents: DataFrame) -> DataFrame:
        hash_lines_udf = make_arrow_udf(self.spark, _hash_lines, "array<binary>")
        return documents.select(*document_key(), hash_lines_udf("text").alias("keys"))

    def _held(self, documents: DataFrame) -> DataFrame:
        """Return the live indexed documents matching these ids, with their `keys`."""
        ids = documents.select(document_key()[0]).distinct()
        changes = self._read("documents", self._updates())
        return _get_live_documents(changes.join(ids, "id_hash", "left_semi"))

    def _common(self, counts: DataFrame) -> DataFrame:
        return (
            _sum_changes(counts)
            .filter(F.col("change") >= self.min_documents)
            .select("key")
        )

    def _apply(self, documents: DataFrame, change: int) -> None:
        prior_updates = self._updates()
        update_path = self._next_folder(prior_updates)
        self._write(
            "documents",
            update_path,
            documents.withColumn("change", F.lit(change).cast("long")),
        )
        lines = self._read("documents", [update_path]).select(
            F.explode("keys").alias("key"), "change"
        )
        self._write("counts", update_path, _sum_changes(lines))

        crossings = self._crossings(
            self._read("counts", prior_updates), self._read("counts", [update_path])
        )
        filters = stored(
            self._updated_filters(crossings, self._read("filters", prior_updates[-1:]))
        )
        overflowed_shards = filters.filter(F.col("filter").isNull())
        if not overflowed_shards.isEmpty():
            counts = self._read("counts", [*prior_updates, update_path]).select(
                "*", self._shard
            )
            common_keys = self._common(
                counts.join(overflowed_shards, "shard", "left_semi")
            )
            keys_to_insert = common_keys.withColumn("is_common", F.lit(True))
            rebuilt_filters = self._updated_filters(
                keys_to_insert, self._read("filters", [])
            )
            filters = filters.dropna().unionByName(rebuilt_filters)
        self._write("filters", update_path, filters)
        if len(prior_updates) >= MAX_UPDATES:
            self.compact()

    def _crossings(self, counts: DataFrame, changes: DataFrame) -> DataFrame:
        """Return the keys that `changes` moves across the threshold, with their new `is_common`."""
        affected_counts = counts.join(changes.select("key"), "key", "left_semi")
        prior_counts = affected_counts.groupBy("key").agg(
            F.sum("change").alias("before")
        )
        was_common = or_zero("before") >= self.min_documents
        is_common = or_zero("before") + F.col("change") >= self.min_documents
        crossings = changes.join(prior_counts, "key", "left").filter(
            was_common != is_common
        )
        return crossings.select("key", is_common.alias("is_common"))

    def _updated_filters(self, crossings: DataFrame, filters: DataFrame) -> DataFrame:
        crossings_by_shard = crossings.select("*", self._shard).groupBy("shard")
        return crossings_by_shard.cogroup(filters.groupBy("shard")).applyInArrow(
            _update_filter, TABLES["filters"]
        )

    def _updates(self) -> list[str]:
        """List the committed update folders from the latest compaction onward, oldest first."""
        markers = files.glob(self.spark, f"{self.folder}/update-*/filters/_SUCCESS")
        folders = [marker.removesuffix("/filters/_SUCCESS") for marker in markers]
        snapshot_indices = [
            i for i, folder in enumerate(folders) if folder.endswith("-full")
        ]
        return folders[max(snapshot_indices, default=0) :]

    def _next_folder(self, prior_updates: list[str]) -> str:
        version = (
            int(prior_updates[-1].rpartition("/")[2].split("-")[1]) + 1
            if prior_updates
            else 0
        )
        return f"{self.folder}/update-{version:08d}-{uuid4().hex}"

    def _read(self, table: str, update_paths: list[str]) -> DataFrame:
        if not update_paths:
            return self.spark.createDataFrame([], TABLES[table]).filter(F.lit(False))
        return self.spark.read.schema(TABLES[table]).parquet(
            *[f"{path}/{table}" for path in update_paths]
        )

    def _write(self, table: str, update_path: str, rows: DataFrame) -> None:
        rows.write.options(**files.WRITE_OPTIONS).parquet(f"{update_path}/{table}")


def _line_removal_columns(found: Column) -> dict[str, Column]:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), found["lines"]
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    all_lines = F.split(or_empty("text"), "\n")
    return {
        "text": F.when(found.isNull(), F.col("text")).otherwise(
            let(all_lines, join_remaining_lines)
        ),
        "n_lines": F.size(all_lines).cast("long"),
        "n_dropped": or_zero(F.array_size(found["lines"])).cast("long"),
    }


def drop_common_lines(documents: DataFrame, min_documents: int = 10) -> DataFrame:
    """Remove lines that appear in at least `min_documents` input documents from every `text`.

    Texts of any length are split on line feeds, and the remaining lines are rejoined with them.
    Adds `n_lines` (before removal) and `n_dropped`. A null or empty text counts as one blank line
    and is left unchanged. Ids may be null. Rows with the same id and text count as one document,
    but all are returned. Other columns are preserved, but existing `n_lines` and `n_dropped`
    columns are overwritten. Empty input produces an empty result.
    """
    spark = documents.sparkSession
    index = LineIndex(
        spark,
        scratch.new_scratch_path(spark),
        min_documents,
        8 * get_parallelism(spark),
    )
    index.insert(documents)
    return index.clean(documents)
