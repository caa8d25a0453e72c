"""Write streams to warehouse tables with exactly-once semantics across restarts.

Spark checkpoints a micro-batch's input offsets and starting state before passing it to the sink,
and replays the last batch with the same ID after a restart. The sinks here are idempotent on replay.
"""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.joins import empty_like
from tillroll.session import get_parallelism
from tillroll.storage.keyed_table import KeyedTable
from tillroll.storage.warehouse import Warehouse

# State grows with the panel, so keep it on disk rather than on the heap, with changelog checkpoints.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No stream here emits rows on a timeout or watermark, so no-data micro-batches are unnecessary.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

_STREAM_START_LOCK = threading.Lock()


@contextmanager
def _stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the settings a query copies at startup, keeping any state store overrides."""
    with _STREAM_START_LOCK:
        settings = {
            name: spark.conf.get(name, value)
            for name, value in STATE_STORE_SETTINGS.items()
        }
        settings["spark.sql.shuffle.partitions"] = str(get_parallelism(spark))
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


class StreamRunner:
    """Runs streaming queries, storing their output tables and checkpoints in a warehouse.

    With a trigger `interval` such as "1 minute", a query runs until it is stopped. Without one, it
    processes all available data and returns, which suits scheduled jobs.
    """

    def __init__(self, warehouse: Warehouse, interval: str | None = None):
        self.warehouse = warehouse
        self.interval = interval

    def upsert(
        self,
        name: str,
        keys: list[str],
        updates: DataFrame,
        transform_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    ) -> DataFrame:
        """Upsert a streaming aggregate's updates into a table by `keys` and return the table.

        `transform_batch` converts each micro-batch of updates into the rows to merge.
        """
        table = self.warehouse.keyed(name, keys)

        def merge_batch(batch_df: DataFrame, batch_no: int) -> None:
            # Materialize the batch so the stateful operator runs exactly once and in full. This is
            # required even for an already applied batch, or the stream's state would not advance.
            batch_df.persist().count()
            try:
                if not table.has_applied(batch_no):
                    table.merge(transform_batch(batch_df), batch_no)
            finally:
                batch_df.unpersist()

        self.for_each_batch(name, updates, merge_batch, table)
        return table.read()

    def for_each_batch(
        self,
        name: str,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        table: KeyedTable,
    ) -> None:
        """Pass each micro-batch and its 1-based number to `process_batch`, which must be idempotent.

        If no data has ever arrived, it is called with an empty batch 0 so it can create `table`.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode("update").trigger(**trigger)
        writer = writer.foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, batch_id + 1)
        )
        with _stream_settings(self.warehouse.spark):
            query = writer.start(
                checkpointLocation=self.warehouse.path(f"stream_progress/{name}")
            )
        query.awaitTermination()
        if not table.exists():
            process_batch(empty_like(stream_df), 0)
