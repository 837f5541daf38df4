"""Helpers for creating and configuring Spark sessions and running concurrent actions."""

import sys
import threading
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
PARTITION_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

DEFAULT_SETTINGS = {
    # Joins on hot keys rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state has one row per site or map cell and may not fit in the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column expression triples the time to build it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Stack of previous values per (session, setting). Values are restored in LIFO order, whichever scope exits first.
_open_scopes: dict[tuple[SparkSession, str], list[str | None]] = defaultdict(list)
_scopes_lock = threading.Lock()


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("siteatlas").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def partition_bytes(spark: SparkSession) -> int:
    """Return AQE's target size for coalesced shuffle partitions, in compressed bytes."""
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(PARTITION_BYTES_SETTING)
    )


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings inside a `with` block and restore the previous values on exit.

    Scopes may overlap across threads: a setting is restored when the last scope that uses it exits.
    """
    with _scopes_lock:
        for name, value in settings.items():
            _open_scopes[spark, name].append(spark.conf.get(name, None))
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _scopes_lock:
            for name in settings:
                previous_value = _open_scopes[spark, name].pop()
                if previous_value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave the cluster idle.

    Waits for all actions, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
