"""SparkSession setup, temporary config overrides and concurrent execution of actions."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import RLock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOW_DISK_SETTINGS = {
    # Without this, shuffle files stay on disk until their query is garbage collected.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

_settings_lock = RLock()
_low_disk_ref_counts: Counter[SparkSession] = Counter()
_saved_settings: dict[SparkSession, dict[str, str | None]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one set by `spark-submit`."""
    builder = SparkSession.builder.appName("tallystar")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings.

    Threads share the session, so a lock is held for the whole block. Keep the block short.
    """
    with _settings_lock:
        previous_settings = _swap_settings(spark, settings)
        try:
            yield
        finally:
            _swap_settings(spark, previous_settings)


@contextmanager
def sparing_disk(spark: SparkSession) -> Iterator[None]:
    """Reduce disk usage in a block: clean up shuffle files after each action and use zstd Parquet.

    Usage is reference counted, so blocks in different threads may overlap. The last one to exit
    restores the session's settings.
    """
    with _settings_lock:
        if not _low_disk_ref_counts[spark]:
            _saved_settings[spark] = _swap_settings(spark, _LOW_DISK_SETTINGS)
        _low_disk_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _low_disk_ref_counts[spark] -= 1
            if not _low_disk_ref_counts[spark]:
                del _low_disk_ref_counts[spark]
                _swap_settings(spark, _saved_settings.pop(spark))


def _swap_settings(
    spark: SparkSession, settings: Mapping[str, str | None]
) -> dict[str, str | None]:
    """Apply `settings` and return the previous values. A value of None unsets the key."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
    return previous_settings


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    Executors left idle by one action can run tasks from the others. All actions finish before any
    exception is raised, so the caller can clean up safely.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
