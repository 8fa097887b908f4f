"""SparkSession setup for the CLI, and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Performance tuning only; these settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with the recommended settings; ``spark-submit`` sets master and resources."""
    conf = {**RECOMMENDED_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("mailyield").config(map=conf).getOrCreate()


def create_local_session(
    cores: int, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local session with one shuffle partition and one file-listing task per core."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
            **(overrides or {}),
        }
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle.

    Returns the results in input order. If an action fails, its error is raised after all finish.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
