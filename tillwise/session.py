"""SparkSession setup and concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results.
RECOMMENDED_SETTINGS = {
    # Delete checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Use a shuffled hash join for the few irregular tickets when all their partitions are small, to avoid sorting the rest.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let AQE coalesce the partitions of a small cached table to avoid writing hundreds of small files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Reuse generated code across jobs, and skip Python stack inspection for every column expression.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a SparkSession with the recommended settings. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("tillwise").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that one job's straggler tasks don't leave the cluster idle."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
