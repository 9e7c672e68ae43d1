"""SparkSession configuration and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

RECOMMENDED_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load produces several hundred codegen classes. Cache them, and resolve class names without
    # fetching per-session artifacts over the network.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column costs more than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(
    local_cores: int | None = None, local_memory: str = "8g"
) -> SparkSession.Builder:
    """Return a session builder with the recommended settings, none of which affect results.

    Omit `local_cores` under spark-submit, which sets the master itself.
    """
    builder = SparkSession.builder.appName("starloom").config(
        map=RECOMMENDED_SPARK_CONF
    )
    if local_cores is None:
        return builder
    return (
        builder.master(f"local[{local_cores}]")
        .config("spark.sql.shuffle.partitions", local_cores)
        .config("spark.ui.showConsoleProgress", False)
        .config("spark.driver.memory", local_memory)
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        # Listing a few hundred monthly partitions locally is faster than starting a listing job.
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", 1024)
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently so that straggler tasks do not leave executors idle.

    Waits for all jobs, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, job: Callable[..., Result], *iterables: Iterable
) -> list[Result]:
    """Apply `job` to the iterables like `map`, running all calls concurrently."""
    return run_concurrently(
        spark, *(partial(job, *args) for args in zip(*iterables, strict=True))
    )
