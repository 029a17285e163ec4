"""Helpers for creating a SparkSession and running independent actions concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Spark regenerates the full plan description after every stage, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    # Prefer shuffled hash join to sort-merge when every build-side partition is under this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # These three settings let iterations and micro-batches reuse the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Each aggregate and sort in a task starts by zeroing a memory page, up to 64 MB by default.
    "spark.buffer.pageSize": "4m",
}


def open_session(options: Mapping[str, object] | None = None) -> SparkSession:
    """Get or create a session with the library defaults. The library also runs on any session."""
    settings = {**SESSION_OPTIONS, **(options or {})}
    return (
        SparkSession.builder.appName("reelmetrics").config(map=settings).getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so small jobs do not leave cores idle.

    The threads inherit the caller's job group and scheduler pool. Exceptions propagate only after
    all actions have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
