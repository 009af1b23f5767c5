"""Create and configure the Spark session, and run Spark actions concurrently."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Settings that only take effect at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A job's tables share most of their query plans, so they can reuse cached generated code.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Capturing the Python call site of every expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Defaults that apply unless the cluster or the caller has set a value.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Interval rows are small but expensive to process, so preserve parallelism on small inputs.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Rows reach the writer clustered by month, so skip sorting them after expansion to daily rows.
    MAX_FILE_WRITERS_SETTING: "32",
    # Listing ten years of monthly partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Streaming state retains every row seen, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Number of active ``recommended`` contexts per (session, setting).
_setting_ref_counts: Counter[tuple[str, str]] = Counter()
_setting_ref_counts_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Results never depend on its settings, so any session can be used."""
    builder = SparkSession.builder.appName("cubbyhouse")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key in RECOMMENDED_SETTINGS.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, RECOMMENDED_SETTINGS[key])
    return spark


@contextmanager
def recommended(spark: SparkSession, key: str) -> Iterator[None]:
    """Set ``key`` to its recommended value if it is unset, until the last context using it exits."""
    ref_key = (spark._jsparkSession.sessionUUID(), key)
    with _setting_ref_counts_lock:
        is_managed = ref_key in _setting_ref_counts or spark.conf.get(key, None) is None
        if is_managed:
            spark.conf.set(key, RECOMMENDED_SETTINGS[key])
            _setting_ref_counts[ref_key] += 1
    try:
        yield
    finally:
        if is_managed:
            with _setting_ref_counts_lock:
                _setting_ref_counts[ref_key] -= 1
                if not _setting_ref_counts[ref_key]:
                    del _setting_ref_counts[ref_key]
                    spark.conf.unset(key)


def run_concurrently(actions: Mapping[str, Callable[[], Result]]) -> dict[str, Result]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave cores idle.

    Waits for all actions to finish and then raises the first failure, if any.
    """
    spark = SparkSession.active()
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
