"""Upserts and deletes on plain Parquet, for clusters without a table format that supports MERGE.

Each merge writes only its changes to a new numbered commit folder. A commit becomes visible once
Spark marks it complete, so an interrupted merge leaves the table intact. Partitions with many
commits are compacted into a full snapshot without deleted rows, which keeps reads cheap. Their
older folders are then read only to replay the last batch, and may be expired later.
"""

import json
import math
import re
from collections import defaultdict
from collections.abc import Collection
from copy import copy
from itertools import takewhile
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.operators.joins import empty_like, join_null_safe
from tillroll.operators.ranking import first_per_group
from tillroll.storage import files

TOMBSTONE_COLUMN = "_removed"
MAX_CHANGE_FOLDERS = 16
DEFAULT_PARTITION = "none"
# Maximum number of partitions to name in a glob. Above this, all partitions are listed.
MAX_NAMED_PARTITIONS = 256


class KeyedTable:
    """A merge-on-read table with at most one row per key. Key comparisons are null-safe.

    `partition` is a low-cardinality string expression, such as a month, that must never change for
    a given key. Lookups and merges then touch only the partitions of their input rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: list[str],
        partition: Column | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.keys = keys
        self.partition = partition
        self._before_batch = math.inf

    def before(self, batch_no: int) -> Self:
        """Return a snapshot of the table before `batch_no` was merged. Use it only for reads.

        A step that updates several tables reads them all this way, so a retry after a failure
        between its merges sees the same data as the first attempt.
        """
        snapshot = copy(self)
        snapshot._before_batch = batch_no
        return snapshot

    def exists(self) -> bool:
        """Return whether the table has any completed commit."""
        return bool(self._completed())

    def last_batch(self) -> int | None:
        """Return the highest merged batch number, or None if there is none."""
        return max(
            (n for n in map(_parse_batch_id, self._completed()) if n >= 0), default=None
        )

    def has_applied(self, batch_no: int) -> bool:
        """Return whether this batch or a later one has been merged."""
        last_batch_no = self.last_batch()
        return last_batch_no is not None and batch_no <= last_batch_no

    def merge(self, changes: DataFrame, batch_no: int | None = None) -> None:
        """Upsert one row per key, and delete the keys whose `TOMBSTONE_COLUMN` is true.

        Pass `batch_no` to make retries idempotent: an already applied batch is skipped.
        """
        if batch_no is not None and self.has_applied(batch_no):
            return
        kind = "changes" if batch_no is None else f"batch-{batch_no}"
        commit_path = self._write(kind, changes, self._partitioning())
        written_paths = files.glob(self.spark, f"{commit_path}/partition=*")
        self._tidy(
            self._histories(
                {path.rpartition("/partition=")[2] for path in written_paths}
            )
        )

    def synchronise(self, rows: DataFrame) -> None:
        """Make the table match `rows` by merging only the inserts, updates and deletes."""
        if self.exists():
            stored = self.read().select(*rows.columns)
            deletes = join_null_safe(
                stored, rows.select(*self.keys), self.keys, "left_anti"
            )
            upserts = rows.subtract(stored).withColumn(TOMBSTONE_COLUMN, F.lit(False))
            rows = upserts.union(deletes.withColumn(TOMBSTONE_COLUMN, F.lit(True)))
        self.merge(rows)

    def insert_missing(self, rows: DataFrame) -> None:
        """Insert rows with new keys, leaving existing rows unchanged."""
        self.merge(self.missing(rows))

    def missing(self, rows: DataFrame) -> DataFrame:
        """Return the input rows whose keys are not in the table."""
        return join_null_safe(
            rows, self.lookup(rows).select(*self.keys), self.keys, "left_anti"
        )

    def lookup(self, rows: DataFrame) -> DataFrame:
        """Return stored rows matching the keys of `rows`, which must have the table's columns."""
        if not self.exists():
            return empty_like(rows)
        partition = self._partitioning()
        partition_values = (
            None if partition is None else collect_partition_values(rows, partition)
        )
        return self._filtered(self.read(partition_values), rows, "left_semi")

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the given partitions."""
        if not self.exists():
            raise FileNotFoundError(f"no complete table at {self.folder}")
        histories = self._histories(
            None if partitions is None else set(partitions)
        ).values()
        schema = json.loads(files.read_text(self.spark, f"{self.folder}/schema.json"))
        reader = self.spark.read.schema(StructType.fromJson(schema))
        rows = reader.parquet(*[history[0] for history in histories])
        if change_paths := [folder for history in histories for folder in history[1:]]:
            changes = reader.parquet(*change_paths)
            unchanged = self._filtered(rows, changes, "left_anti")
            rows = unchanged.union(
                first_per_group(changes, self.keys, [F.desc("_number")])
            )
        return rows.filter(~F.col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN, "_number")

    def _filtered(self, stored: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        """Filter `stored` with a null-safe semi or anti join against `keys_df`."""
        return join_null_safe(stored, keys_df.select(*self.keys), self.keys, how)

    def _partitioning(self) -> Column | None:
        return self.partition

    def _completed(self) -> list[str]:
        markers = files.glob(self.spark, f"{self.folder}/[0-9]*/_SUCCESS")
        commits = (marker.removesuffix("/_SUCCESS") for marker in markers)
        return list(
            takewhile(
                lambda commit: _parse_batch_id(commit) < self._before_batch, commits
            )
        )

    def _in_force(self) -> list[str]:
        """Return the completed commits that may still contain current rows."""
        return self._completed()

    def _histories(self, wanted: set[str] | None) -> dict[str, list[str]]:
        """Map each partition in `wanted` (all if None) to its active data folders, oldest first."""
        active_commits = set(self._in_force())
        histories = defaultdict(list)
        pattern = (
            f"{{{','.join(wanted)}}}"
            if wanted and len(wanted) <= MAX_NAMED_PARTITIONS
            else "*"
        )
        for folder in files.glob(
            self.spark, f"{self.folder}/[0-9]*/partition={pattern}"
        ):
            commit_path, _, name = folder.rpartition("/partition=")
            if commit_path in active_commits and (wanted is None or name in wanted):
                previous_paths = (
                    [] if commit_path.endswith("-full") else histories[name]
                )
                histories[name] = [*previous_paths, folder]
        return dict(histories)

    def _tidy(self, histories: dict[str, list[str]]) -> None:
        if to_compact := [
            name for name in histories if len(histories[name]) > MAX_CHANGE_FOLDERS
        ]:
            self._write("full", self.read(to_compact), self._partitioning())

    def _write(self, kind: str, rows: DataFrame, partition: Column | None) -> str:
        versions = [
            int(re.search(r"/(\d+)-[^/]*$", folder)[1]) for folder in self._completed()
        ]
        next_version = max(versions, default=0) + 1
        is_deleted = (
            F.col(TOMBSTONE_COLUMN)
            if TOMBSTONE_COLUMN in rows.columns
            else F.lit(False)
        )
        rows = rows.withColumns(
            {TOMBSTONE_COLUMN: is_deleted, "_number": F.lit(next_version)}
        )
        if not files.exists(self.spark, f"{self.folder}/schema.json"):
            files.write_text(
                self.spark, f"{self.folder}/schema.json", rows.schema.json()
            )
        if partition is None:
            rows = rows.withColumn("partition", F.lit(DEFAULT_PARTITION))
        else:
            rows = rows.withColumn("partition", _partition_or_default(partition))
            rows = rows.hint("rebalance", "partition")
        commit_path = f"{self.folder}/{next_version:08d}-{kind}"
        with files.replacing(self.spark, commit_path) as folder:
            rows.write.options(**files.PARQUET_OPTIONS).parquet(
                folder, partitionBy="partition"
            )
        return commit_path


def _parse_batch_id(merge: str) -> int:
    """Return the batch number in a commit path, or -1 if it has none."""
    match = re.search(r"-batch-(\d+)$", merge)
    return int(match[1]) if match else -1


def _partition_or_default(partition: Column) -> Column:
    return F.coalesce(partition, F.lit(DEFAULT_PARTITION))


def collect_partition_values(rows: DataFrame, *partitions: Column) -> list[str]:
    """Collect the distinct values of the given low-cardinality partition expressions."""
    values = rows.select(
        F.explode(F.array(*map(_partition_or_default, partitions)))
    ).distinct()
    return [value for (value,) in values.collect()]
