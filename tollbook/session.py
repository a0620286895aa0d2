"""Spark session defaults and helpers for concurrent actions and scoped caching."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

ADAPT_CACHED_PLANS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SETTINGS_LOCK = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when spark-submit provides it."""
    builder = SparkSession.builder.appName("tollbook")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first failure is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within a ``with`` block, preserving lineage to recover from executor loss.

    Unless the session is configured otherwise, Spark may coalesce small cached partitions so
    that downstream writes do not produce a small file for each one.
    """
    conf = df.sparkSession.conf
    with _SETTINGS_LOCK:
        is_unset = conf.get(ADAPT_CACHED_PLANS, None) is None
        if is_unset:
            conf.set(ADAPT_CACHED_PLANS, "true")
        try:
            df.persist()
        finally:
            if is_unset:
                conf.unset(ADAPT_CACHED_PLANS)
    try:
        yield df
    finally:
        df.unpersist()
