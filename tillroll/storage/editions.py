"""Versioned sets of output tables that are published atomically.

Outputs are staged in an unreferenced draft folder. Publishing writes one small file, the next
numbered manifest, and readers use the manifest with the highest number. Nothing is moved or
overwritten, so a failure at any point leaves the current edition readable, even on an object store.
Folders that no manifest references are orphaned and may be expired.
"""

import hashlib
import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.numbers import or_zero
from tillroll.operators.joins import spread
from tillroll.storage import files
from tillroll.storage.files import resolve_arrow_path
from tillroll.storage.warehouse import Warehouse

INVENTORY = "inventory"
INVENTORY_SCHEMA = "file string, bytes long, sha256 string"
READ_CHUNK_BYTES = 1 << 20

Metadata = dict[str, Any]


@dataclass(frozen=True)
class Edition:
    """A published version of `outputs`, with the publisher's metadata in `facts`."""

    number: int
    outputs: Warehouse
    facts: Metadata

    def damage(self) -> DataFrame:
        """Return each `file` that is 'missing', 'unlisted', 'resized' or 'altered'.

        Executors checksum every file for comparison with the inventory recorded at publication.
        """
        inventory = self.outputs.read(INVENTORY, StructType.fromDDL(INVENTORY_SCHEMA))
        expected = inventory.toDF("file", "listed_bytes", "listed_sha256")
        problem = (
            F.when(F.isnull("bytes"), "missing")
            .when(F.isnull("listed_bytes"), "unlisted")
            .when(F.col("bytes") != F.col("listed_bytes"), "resized")
            .when(F.col("sha256") != F.col("listed_sha256"), "altered")
        )
        joined = expected.join(_build_inventory(self.outputs), "file", "full")
        return joined.select("file", problem.alias("problem")).dropna(subset="problem")


@dataclass(frozen=True)
class DraftEdition:
    """Staged `outputs` to be published as the successor of edition number `after`."""

    outputs: Warehouse
    after: int


class Editions:
    """Manages the editions under `folder`, with separate manifests for each `series`."""

    def __init__(self, spark: SparkSession, folder: str, series: str = "published"):
        self.spark = spark
        self.folder = folder
        self.manifests = files.Journal(spark, f"{folder}/{series}")

    def current(self) -> Edition | None:
        """Return the latest edition of this series, or None if none has been published."""
        return next(self.newest_first(), None)

    def newest_first(self) -> Iterator[Edition]:
        """Iterate over all published editions, newest first."""
        return map(self._edition, reversed(self.manifests.numbers()))

    def draft(self, outputs: Warehouse | None = None) -> DraftEdition:
        """Start the next edition in a new folder, or reuse another edition's `outputs`."""
        draft_path = f"{self.folder}/editions/{files.generate_sortable_id()}"
        return DraftEdition(
            outputs or Warehouse(self.spark, draft_path), self.manifests.last_number()
        )

    def publish(self, draft: DraftEdition, metadata: Metadata) -> Edition:
        """Publish and return the draft; fail if another edition was published since it started.

        `metadata` must uniquely identify the content. If the current edition has the same metadata
        and passes its integrity check, it is returned instead, which makes reruns idempotent.
        """
        current = self.current()
        if current and current.facts == metadata and current.damage().isEmpty():
            return current
        if not draft.outputs.has(INVENTORY):
            draft.outputs.replace(INVENTORY, _build_inventory(draft.outputs))
        manifest = {
            "folder": draft.outputs.folder.removeprefix(f"{self.folder}/"),
            "facts": metadata,
        }
        self.manifests.write(draft.after + 1, json.dumps(manifest, indent=2))
        return self._edition(draft.after + 1)

    def reissue(self, edition: Edition) -> Edition:
        """Republish an earlier edition or one from another series; fail if its files changed."""
        if not edition.damage().isEmpty():
            raise OSError(f"the files under {edition.outputs.folder} have been changed")
        return self.publish(self.draft(edition.outputs), edition.facts)

    def _edition(self, number: int) -> Edition:
        manifest = json.loads(self.manifests.read(number))
        outputs = Warehouse(self.spark, f"{self.folder}/{manifest['folder']}")
        return Edition(number, outputs, manifest["facts"])


def _build_inventory(outputs: Warehouse) -> DataFrame:
    prefix = files.qualify_path(outputs.spark, outputs.folder)
    rel_path = F.substr("path", F.lit(len(prefix) + 2))
    listing = files.list_files(outputs.spark, outputs.folder).filter(
        ~rel_path.startswith(f"{INVENTORY}/")
    )

    def add_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = resolve_arrow_path(prefix)

        def compute_checksum(file: str) -> str:
            digest = hashlib.sha256()
            with fs.open_input_stream(
                f"{base_path}/{file}", compression=None
            ) as stream:
                while chunk := stream.read(READ_CHUNK_BYTES):
                    digest.update(chunk)
            return digest.hexdigest()

        for batch in batches:
            checksums = pa.array(
                map(compute_checksum, batch["file"].to_pylist()), pa.string()
            )
            yield batch.append_column("sha256", checksums)

    file_sizes = listing.select(rel_path.alias("file"), F.col("length").alias("bytes"))
    return spread(file_sizes, "file").mapInArrow(add_checksums, INVENTORY_SCHEMA)


def compute_fingerprints(tables: Mapping[str, DataFrame]) -> dict[str, Metadata]:
    """Return each table's row count (`rows`) and order-independent content hash (`digest`)."""

    def compute_fingerprint(name: str) -> DataFrame:
        # xxhash64 skips nulls, so include a null mask to capture their positions.
        null_mask = F.array(*map(F.isnull, tables[name].columns))
        digest = or_zero(F.sum(F.xxhash64("*", null_mask).cast("decimal(20,0)"))).cast(
            "string"
        )
        return tables[name].agg(F.lit(name), F.count("*"), digest)

    fingerprints = reduce(DataFrame.union, map(compute_fingerprint, tables)).collect()
    return {
        name: {"rows": row_count, "digest": digest}
        for name, row_count, digest in fingerprints
    }
