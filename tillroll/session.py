"""Spark session setup and helpers for running independent actions concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # A single shared account or retail chain can hold a third of all line items, so split skewed
    # join partitions even at the cost of an extra shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A build runs hundreds of short stages. Cache their generated code, and avoid the overhead of
    # features that are only needed for debugging or multi-user sessions.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8


def build_session(
    app_name: str = "tillroll", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with `SPARK_SETTINGS`; spark-submit sets master, memory and directories."""
    conf = SparkConf().setAll(list({**SPARK_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.config(conf=conf).appName(app_name).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for a stage that adaptive query execution cannot size.

    This is the session's shuffle partition count, capped at the core count in local mode.
    """
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else partitions
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action on each item concurrently, so small jobs can use idle task slots.

    Waits for all actions to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
