"""SparkSession setup for the CLI and a helper for running jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_MAX_CONCURRENT_JOBS = 16

# These settings affect only run time and memory usage, not query results.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2000 partitions Spark averages the sizes of shuffle blocks, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Listing a few years of monthly partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.ui.enabled": "false",
    # Keep streaming state, such as one row per customer, on disk instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording a Python call site per column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tallyworks")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
    sc = spark.sparkContext
    if sc.master.startswith("local") and not sc.getConf().contains(_SHUFFLE_PARTITIONS):
        # Spark's default of 200 shuffle partitions only adds overhead in local mode.
        spark.conf.set(_SHUFFLE_PARTITIONS, sc.defaultParallelism)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def run_together(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent Spark jobs concurrently so that small jobs can use idle executors.

    Results are returned in the order of `jobs`. The caller's job group and tags are
    inherited, so cancelling the caller cancels them all.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inherit_properties(job)) for job in jobs]
        return [future.result() for future in futures]
