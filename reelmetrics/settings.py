"""Tuning settings, read from the Spark session so that ``spark-submit --conf`` can set them.

They control how work is partitioned across tasks and do not affect exact results.
"""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

HOT_KEY_ROWS = "spark.reelmetrics.hotKeyRows"
MAX_LIST_LENGTH = "spark.reelmetrics.maxListLength"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Narrow rows per task: enough to justify task overhead, few enough to hash in about 200 MB.
_LEAST_ROWS_PER_TASK = 100_000
_MOST_ROWS_PER_TASK = 2_000_000
# Above this limit, tracking shuffle blocks costs more than letting tasks spill.
_MOST_TASKS = 100_000


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count threshold at which a skewed join key is split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS, "200000"))


def max_list_length(spark: SparkSession) -> int:
    """Return the target maximum length for an array of a user's movies or a movie's tags."""
    return int(spark.conf.get(MAX_LIST_LENGTH, "2000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def estimate_task_count(spark: SparkSession, rows: float) -> int:
    """Estimate the task count: one per core that ``rows`` can utilize, or more to fit in memory."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(rows / _LEAST_ROWS_PER_TASK)
    )
    return min(max(2, parallelism, math.ceil(rows / _MOST_ROWS_PER_TASK)), _MOST_TASKS)


@contextmanager
def session_options(
    spark: SparkSession, options: Mapping[str, object]
) -> Iterator[None]:
    """Override session options within a ``with`` block and restore them on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
