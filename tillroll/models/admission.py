"""Receipt and user lookups that validate lines for the fact table in incremental jobs.

Joining each batch to the app's tables would scan all receipts and users every time. Their ids are
stored in hash buckets instead, so a batch reads only the buckets that its own ids hash to.
"""

from pyspark.sql import DataFrame

from tillroll.models import facts, staging
from tillroll.session import run_concurrently
from tillroll.sources.tables import Sources
from tillroll.storage.bucketed_table import sync_from_files
from tillroll.storage.scratch import as_table
from tillroll.storage.warehouse import Warehouse

# Source table -> (join key on the line, transform that builds the lookup rows).
LOOKUPS = {
    "raw_receipts": ("receipt_id", staging.completed_receipt_ids),
    "raw_users": ("user_id", facts.user_keys),
}
LINE_JOIN_KEYS = [key for key, _ in LOOKUPS.values()]


class BucketedIdLookups:
    """Bucketed id lookups for the job that maintains `owner_table`, synced from source files."""

    def __init__(self, warehouse: Warehouse, owner_table: str, sources: Sources):
        self.sources = sources
        self.tables = {
            table: warehouse.bucketed(f"{owner_table}_{key}s", [key])
            for table, (key, _) in LOOKUPS.items()
        }

    def look_up(self, lines: DataFrame) -> list[DataFrame]:
        """Return the completed receipts and the known panelists referenced by `lines`."""
        return self._found(as_table(lines.select(*LINE_JOIN_KEYS).distinct()))

    def refused(self, lines: DataFrame) -> DataFrame:
        """Return the distinct `LINE_JOIN_KEYS` with no completed receipt or no known panelist."""
        ids = as_table(lines.select(*LINE_JOIN_KEYS).distinct())
        completed_receipts, users = self._found(ids)
        incomplete = ids.join(completed_receipts, "receipt_id", "left_anti")
        return as_table(
            incomplete.unionByName(ids.join(users, "user_id", "left_anti")).distinct()
        )

    def fact_rows(self, raw_lines: DataFrame) -> DataFrame:
        """Build the fact rows for a batch of raw lines."""
        completed_receipts, users = self.look_up(raw_lines)
        lines = staging.get_product_lines(raw_lines)
        return facts.select_fact_columns(
            lines.join(completed_receipts, "receipt_id").join(users, "user_id")
        )

    def _found(self, ids: DataFrame) -> list[DataFrame]:
        def sync_and_look_up(table: str) -> DataFrame:
            (key, transform), lookup_table = LOOKUPS[table], self.tables[table]
            sync_from_files(
                lookup_table,
                self.sources.path(table),
                lambda predicate: transform(self.sources[table].filter(predicate)),
            )
            return lookup_table.lookup(ids.select(key).distinct())

        return run_concurrently(self.sources.spark, sync_and_look_up, LOOKUPS)
