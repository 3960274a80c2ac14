"""Spark session configuration and session-level helpers."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The ICU case tables scan every code point when first used, which stalls each new executor.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended defaults, overridden by ``settings``."""
    options = SETTINGS | (settings or {})
    return SparkSession.builder.appName("crewlens").config(map=options).getOrCreate()


@contextmanager
def scoped_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override session settings within the context and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_cache_capacity_bytes(spark: SparkSession) -> int:
    """Return a lower bound on the total storage memory of the active executors."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    storage_bytes = sorted(
        executor.totalOnHeapStorageMemory() for executor in executors
    )
    # The list includes the driver, which caches data only when it is the sole entry.
    return sum(storage_bytes[:-1] or storage_bytes)


class WorkerCachedBroadcast:
    """Broadcasts a bounded-size object that each Python worker deserializes once and caches.

    Unlike a plain broadcast, it also serializes this package's classes, as Arrow UDFs do.
    """

    def __init__(self, spark: SparkSession, value) -> None:
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self):
        """This worker's cached copy, deserialized on first access."""
        payload = self._broadcast.value
        if "value" not in payload:
            payload["value"] = cloudpickle.loads(payload["packed"])
        return payload["value"]


def create_local_dataframe(spark: SparkSession, **columns) -> DataFrame:
    """Create a small DataFrame from in-memory columns via Arrow."""
    return spark.createDataFrame(pa.table(columns))


def run_concurrently(
    spark: SparkSession, job: Callable, items: Iterable, threads: int = 8
) -> list:
    """Submit one Spark job per item concurrently and return the results in input order."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]
