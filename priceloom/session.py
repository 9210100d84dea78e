"""Helpers for creating a Spark session and running independent jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Product rows are small but CPU-intensive, so even 1 MB of them should be spread across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # One dashboard run overflows the default codegen cache, and streaming jobs repeat that run.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    # Stored tables are partitioned by day, and one listing task per partition takes longer than reading the data.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Spark regenerates the full plan description after every stage, which is slow for these wide plans.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}
_MAX_CONCURRENT_JOBS = 8


def create_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with adaptive query execution enabled. ``master`` defaults to the launcher's setting."""
    builder = SparkSession.builder.appName("priceloom").config(
        map=_SPARK_CONF | dict(extra_conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently[T](spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
