"""Spark session creation and configuration helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_JOBS = 6
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, so whole-stage codegen would be slower for them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. Results do not depend on any of them."""
    builder = SparkSession.builder.appName("askmill").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def known_time_zones(spark: SparkSession) -> list[str]:
    """Return the IANA time zone IDs that Spark supports."""
    zone_ids = getattr(spark._jvm, "java.time.ZoneId").getAvailableZoneIds()
    return sorted(getattr(spark._jvm, "java.lang.String").join(" ", zone_ids).split())


def run_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Run independent Spark jobs concurrently, in the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Override a session setting for the duration of a ``with`` block."""
    original_value = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, original_value)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap glob listing tasks at the default parallelism, instead of Spark's one task per file."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return setting(spark, key, spark.sparkContext.defaultParallelism)
