"""Spark session setup and tuning for dockpulse jobs.

These settings only affect performance and display. Results are the same in any session, regardless
of its time zone.
"""

import math
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default encoding, this one has statistics, so time filters can prune row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Snapshots compress to a few bytes per row, so even small files benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Batches run the same query plans. These two settings let them reuse Spark's generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the call site of every Column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Sorting this many snapshots uses about 250 MB of memory.
ROWS_PER_TASK = 1_000_000

_SETTINGS_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("dockpulse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def changed_settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Override session settings and restore them on exit. Holds a lock, so keep the block short."""
    with _SETTINGS_LOCK:
        original_settings = {key: spark.conf.get(key, None) for key in changes}
        try:
            for key, value in changes.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, int]
) -> Iterator[None]:
    """Temporarily apply defaults for tuning settings that are unset in the session.

    The block does not hold the lock, so it may be long-running. Other threads see these settings
    while it runs, so they must not affect results.
    """
    with _SETTINGS_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def bounded_tasks(scanned: DataFrame) -> Iterator[None]:
    """Temporarily raise scan and shuffle parallelism to cap tasks at about ``ROWS_PER_TASK`` rows.

    Spark sizes partitions by bytes on disk, but snapshots are about 20 times larger in memory, so
    a sort task could otherwise use gigabytes. Row groups are never split across scan tasks.
    """
    spark = scanned.sparkSession
    target = math.ceil(scanned.count() / ROWS_PER_TASK)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    defaults = {
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": shuffle_partitions,
    }
    with default_settings(
        spark, {key: target for key, num in defaults.items() if num < target}
    ):
        yield


def run_concurrently(
    spark: SparkSession, *jobs: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Run independent jobs concurrently so that straggler tasks do not leave executors idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
