"""SparkSession configuration and concurrent job execution."""

import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join if all lookup partitions are small, to avoid sorting the larger side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Reuse compiled code for identical stages across jobs.
    "spark.sql.codegen.useIdInClassName": "false",
    # Listing a few years of monthly partitions is faster on the driver than in a separate job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # The streams accept arbitrarily late records, so keep their state on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs share most of their stages, which overflow the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "4000",
}

CONCURRENT_JOBS = 8

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

T = TypeVar("T")
R = TypeVar("R")


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a configured session. If ``master`` is omitted, spark-submit provides it."""
    builder = SparkSession.builder.appName("martwright")
    if master:
        builder = builder.master(master)
    return apply_defaults(
        builder.config(map=STARTUP_SETTINGS | (settings or {})).getOrCreate()
    )


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the runtime defaults that the jobs rely on, without overriding explicit settings."""
    defaults = dict(RUNTIME_DEFAULTS)
    if is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def dropping_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily clean up shuffle files after each query instead of at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def parallel_map(
    spark: SparkSession, job: Callable[[T], R], inputs: Iterable[T]
) -> list[R]:
    """Run ``job`` on each input in a thread pool, so jobs can use cores that others leave idle.

    Threads inherit the caller's job group and scheduler pool. Results are returned in input order.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in inputs
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently and return their results in argument order."""
    return parallel_map(spark, lambda job: job(), jobs)
