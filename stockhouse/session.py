"""Spark session setup and helpers shared by jobs."""

import os
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Streaming queries keep state per user or pair, which is too large for the executor heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **STATE_STORE_SETTINGS,
    # Streaming queries rerun the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. If ``master`` is omitted, spark-submit provides it."""
    builder = SparkSession.builder.appName("stockhouse")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return ``spark`` if it has these settings, or else a clone with them applied. ``spark`` is never modified."""
    if all(spark.conf.get(name, None) == value for name, value in settings.items()):
        return spark
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for name, value in settings.items():
        cloned_session.conf.set(name, value)
    return cloned_session


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this checkout to the workers' ``PYTHONPATH`` in local mode. On a cluster the package is installed."""
    root = str(Path(__file__).resolve().parents[1])
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if is_local(spark) and root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``. For a plain scan, this is the total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first error, if any.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
