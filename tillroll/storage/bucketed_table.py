"""Hash-bucketed keyed tables that support key lookups without a full table scan."""

import json
import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numbers import or_zero
from tillroll.operators import sieve
from tillroll.operators.joins import empty_like
from tillroll.storage import files
from tillroll.storage.keyed_table import KeyedTable

BUCKET_BYTES = 8 * 2**20
MAX_BUCKETS = 2**16


class BucketedTable(KeyedTable):
    """A keyed table hash-partitioned on `bucket_by`, which must be determined by the keys.

    The table starts with one bucket. When a bucket exceeds `BUCKET_BYTES`, the whole table is
    rewritten atomically into at least four times as many buckets, so the data a lookup reads scales
    with its key count, not the table size. With `within`, each partition has its own buckets.
    Until the first split, the layout matches a keyed table with the same partitioning, so a keyed
    table that has grown large can be opened as a bucketed table without migration.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: list[str],
        bucket_by: list[str] | None = None,
        within: Column | None = None,
    ):
        super().__init__(spark, folder, keys, within)
        self.bucket_by = bucket_by or keys

    def buckets(self) -> int:
        """Return the current number of buckets."""
        oldest_merge = next(iter(self._in_force()), "")
        return _parse_bucket_count(oldest_merge) or 1

    def read_within(self, partition: str) -> DataFrame:
        """Read the current rows from all buckets of one partition."""
        return self.read(
            [partition, *(f"{partition}_{bucket}" for bucket in range(self.buckets()))]
        )

    def make_room(self, changes_df: DataFrame, partition_bytes: int) -> None:
        """Rebucket, if needed, before a merge that adds about `partition_bytes` to a partition.

        This avoids writing a large batch and then immediately rewriting it into more buckets.
        """
        load_factor = partition_bytes / self.buckets() / BUCKET_BYTES
        if load_factor > 1 and self.buckets() < MAX_BUCKETS:
            self._split(
                self.read() if self.exists() else empty_like(changes_df), load_factor
            )

    def _split(self, rows: DataFrame, load_factor: float) -> None:
        num_buckets = min(
            self.buckets() * 2 ** math.ceil(math.log2(2 * load_factor)), MAX_BUCKETS
        )
        self._write(f"buckets-{num_buckets}", rows, self._partitioning(num_buckets))

    def _filtered(self, stored: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        if self.buckets() == 1:
            return super()._filtered(stored, keys_df, how)
        # A multi-bucket table is too large to shuffle just to join the keys of a few batches.
        return sieve.join_sparse(stored, keys_df.select(*self.keys), self.keys, how)

    def _in_force(self) -> list[str]:
        merges = super()._in_force()
        rewrite_indices = [
            index for index, merge in enumerate(merges) if _parse_bucket_count(merge)
        ]
        return merges[max(rewrite_indices, default=0) :]

    def _partitioning(self, num_buckets: int | None = None) -> Column:
        num_buckets = num_buckets or self.buckets()
        bucket = F.pmod(F.xxhash64(*self.bucket_by), F.lit(num_buckets)).cast("string")
        if self.partition is None:
            return bucket
        return (
            self.partition
            if num_buckets == 1
            else F.concat_ws("_", self.partition, bucket)
        )

    def _tidy(self, affected_paths: dict[str, list[str]]) -> None:
        num_buckets, samples = self.buckets(), affected_paths.values()
        if num_buckets > 1:
            # Buckets are evenly sized, so sampling one per partition is enough.
            samples = {
                name.rpartition("_")[0]: affected_paths[name] for name in affected_paths
            }.values()
        sizes = [
            sum(files.total_size(self.spark, path) for path in paths)
            for paths in samples
        ]
        load_factor = max(sizes, default=0) / BUCKET_BYTES
        if load_factor <= 1 or num_buckets >= MAX_BUCKETS:
            super()._tidy(affected_paths)
        else:
            self._split(self.read(), load_factor)


def _parse_bucket_count(merge_name: str) -> int | None:
    match = re.search(r"-buckets-(\d+)$", merge_name)
    return match and int(match[1])


def sync_from_files(
    table: KeyedTable, path: str, read: Callable[[Column], DataFrame]
) -> None:
    """Sync `table` with the source files at `path`, using `read` to derive the table's rows.

    `read` receives a file filter predicate. If nothing changed since the last sync, no files are
    read. If the only change is the addition of newer files, those are loaded incrementally. Any
    other change triggers a full read, and the differences are merged.
    """
    journal = files.Journal(table.spark, f"{table.folder}/mirrored")
    version = journal.last_number()
    watermark, digest = json.loads(journal.read(version)) if version else (0, None)
    modified_at = F.unix_millis("modificationTime")
    file_hash = F.xxhash64("*")
    aggregates = (
        F.max(modified_at),
        F.bit_xor(file_hash),
        F.bit_xor(F.when(modified_at <= watermark, file_hash)),
    )
    *current_state, old_files_digest = (
        files.list_files(table.spark, path).agg(*map(or_zero, aggregates)).first()
    )
    if current_state == [watermark, digest]:
        return
    if old_files_digest == digest:
        table.merge(read(F.unix_millis("_metadata.file_modification_time") > watermark))
    else:
        table.synchronise(read(F.lit(True)))
    journal.write(version + 1, json.dumps(current_state))
