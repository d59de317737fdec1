"""SparkSession helpers and the configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

T = TypeVar("T")

# Static settings, which cannot be changed after the session has started.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs and streams reuse more generated classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# These affect only speed and memory use, never results.
TUNING_SETTINGS = {
    # Split partitions skewed by a hot airport or station key, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing and searching are CPU-intensive, so small shuffles should still use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The JVM does not JIT-compile larger methods, which codegen emits for the 100 report columns.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Weather records compress so well that a file of a few megabytes is worth its own task.
    "spark.sql.files.openCostInBytes": "1m",
    # Streams accept records that arrive years late, so their state must be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Cluster configuration and `settings` override the tuning defaults."""
    conf = SparkConf(loadDefaults=False).setAppName("wingweather")
    conf.setAll([*STARTUP_SETTINGS.items(), *(settings or {}).items()])
    if master:
        conf.setMaster(master)
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    context_conf = spark.sparkContext.getConf()
    for name, value in TUNING_SETTINGS.items():
        if not context_conf.contains(name) and not conf.contains(name):
            spark.conf.set(name, value)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a `with` block and restore them on exit."""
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


def new_session_with_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Copy the configuration to a new session and apply `settings` without affecting `spark`."""
    new_session = spark.newSession()
    initial_settings = new_session.conf.getAll
    for name, value in spark.conf.getAll.items():
        if initial_settings.get(name) != value:
            # Spark rejects changes to static, application-wide settings.
            with suppress(AnalysisException):
                new_session.conf.set(name, value)
    for name, value in settings.items():
        new_session.conf.set(name, value)
    return new_session


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions in parallel threads to improve cluster utilisation."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
