"""Helpers for creating a SparkSession, overriding its settings and running independent actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Above 2000 partitions Spark averages shuffle block sizes, which would hide data skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording a call site for every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
# Settings required by the CSV and JSON readers, regardless of how the session was created.
READER_SETTINGS = {
    # Converting many columns can generate a method that is too long for the JVM to compile. Spark then splits it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # JSON allows duplicate keys (the last value is used). By default Spark treats the whole document as malformed.
    "spark.sql.variant.allowDuplicateKeys": "true",
}
MAX_CONCURRENT_ACTIONS = 8

_settings_lock = RLock()


def get_spark(
    app_name: str = "sluicework", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one with master and resources from ``settings`` or spark-submit."""
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName(app_name)
        .config(map=merged_settings)
        .getOrCreate()
    )


def apply_unless_set(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply ``settings`` without overriding values explicitly set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def apply_reader_settings(spark: SparkSession) -> None:
    """Configure a session for the CSV and JSON readers."""
    apply_unless_set(spark, READER_SETTINGS)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings. A streaming query started in the block keeps them until it terminates."""
    with _settings_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call ``action`` on every item concurrently, so their Spark jobs share the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
