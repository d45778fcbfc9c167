"""Spark session setup and concurrent job execution."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# None of these settings affect results.
SETTINGS = {
    # Share cluster resources between concurrent feed loads.
    "spark.scheduler.mode": "FAIR",
    # Let AQE split skewed partitions that salting does not cover, even in shuffles with thousands of partitions.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Whole-stage codegen would fuse a wide feed's validations into a method too large for the JIT compiler.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Feeds and micro-batches repeat the same small queries, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Listing a year of date partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_SCHEDULER_POOL_KEY = "spark.scheduler.pool"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("ledgerdock").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run ``job`` on all items concurrently, each in a thread that inherits the caller's job group.

    Each thread uses its own scheduler pool, so that a small job does not queue behind a large one. Waits for
    all jobs to finish before raising the first failure.
    """
    sc = spark.sparkContext
    parent_pool = sc.getLocalProperty(_SCHEDULER_POOL_KEY) or "ledgerdock"

    def run_in_pool(index: int, item: Item) -> Result:
        sc.setLocalProperty(_SCHEDULER_POOL_KEY, f"{parent_pool}-{index}")
        return job(item)

    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as executor:
        futures = [
            executor.submit(
                copy_context().run,
                inheritable_thread_target(spark)(run_in_pool),
                index,
                item,
            )
            for index, item in enumerate(items)
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs with `map_concurrently` and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)
