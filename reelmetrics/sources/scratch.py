"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor, cuts the lineage of what follows and tells the optimizer its
true size.
"""

import logging
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from reelmetrics import settings
from reelmetrics.sources import files

logger = logging.getLogger(__name__)

CHECKPOINT_DIR = "spark.checkpoint.dir"
# Writer options for large ID tables: bit-pack IDs to the width that their range requires.
PACKED_IDS = {"parquet.writer.version": "v2"}
# A scratch table is only read by its writer, so it needs no _SUCCESS marker.
_WRITER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
# Allowing more concurrent writers than a task needs avoids sorting by the partition column.
_UNSORTED_SPLIT = {"spark.sql.maxConcurrentOutputFileWriters": 3}


class _Written(NamedTuple):
    folder: files.TemporaryFolder
    row_count: int


_tables: WeakKeyDictionary[DataFrame, _Written] = WeakKeyDictionary()
_trackers: ContextVar[tuple[list[DataFrame], ...]] = ContextVar("trackers", default=())


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(f"file://{tempfile.mkdtemp(prefix='reelmetrics-')}")
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, chosen: str | None) -> str:
    """Return the ``chosen`` output folder, defaulting to a unique path in the shared folder."""
    folder = chosen or files.join_path(
        get_shared_folder(spark), f"output-{uuid.uuid4().hex}"
    )
    logger.info("Results go to %s", folder)
    return folder


def materialize(
    rows: DataFrame, options: dict | None = None, folders_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to a scratch table that persists until released or the application exits.

    ``options`` are passed to the Parquet writer, and ``folders_by`` lists the partition columns.
    """
    return materialize_with_metrics(rows, options, folders_by)[0]


def materialize_with_metrics(
    rows: DataFrame,
    options: dict | None = None,
    folders_by: Sequence[str] = (),
    **metrics: Column,
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    spark = rows.sparkSession
    folder = files.TemporaryFolder(spark, get_shared_folder(spark))
    path = files.join_path(folder.path, "rows")
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    observed = rows.observe(observation, count("*").alias("_row_count"), *metric_exprs)
    writer = observed.write.options(**_WRITER_OPTIONS, **(options or {}))
    writer.parquet(path, partitionBy=folders_by or None)
    metric_values = dict(observation.get)
    table = spark.read.schema(rows.schema).parquet(path)
    _tables[table] = _Written(folder, metric_values.pop("_row_count"))
    for tracker in _trackers.get():
        tracker.append(table)
    return table, metric_values


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count observed during the write."""
    table = materialize(rows)
    return table, _tables[table].row_count


def materialize_split(
    rows: DataFrame, condition: Column
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Materialize ``rows`` and return the full table, the rows matching ``condition`` and the rest.

    The table is partitioned by the condition, so reading one subset does not scan the other.
    """
    flagged = rows.withColumn("meets_condition", condition.eqNullSafe(True))
    with settings.session_options(rows.sparkSession, _UNSORTED_SPLIT):
        stored = materialize(flagged, folders_by=["meets_condition"])
    outputs = (
        stored,
        stored.filter("meets_condition"),
        stored.filter("NOT meets_condition"),
    )
    table, matched, unmatched = (df.drop("meets_condition") for df in outputs)
    _tables[table] = _tables[stored]
    return table, matched, unmatched


def checkpoint_partitions(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``, preserving the current partitioning.

    Parquet scans are split into tasks by byte size, which would put a hot key's rows back in one
    partition and reintroduce skew.
    """
    sc = rows.sparkSession.sparkContext
    folder = get_shared_folder(rows.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return rows.checkpoint()


def materialized_row_count(table: DataFrame) -> int | None:
    """Return the row count of a table from :func:`materialize`, or None for any other DataFrame."""
    return _tables[table].row_count if table in _tables else None


def release(*tables: DataFrame) -> None:
    """Delete tables created by :func:`materialize`. They must not be read afterwards.

    Other DataFrames are ignored, so a loop can release its initial input without a special case.
    """
    for table in tables:
        if table in _tables:
            _tables.pop(table).folder.remove()


@contextmanager
def tracked_tables() -> Iterator[list[DataFrame]]:
    """Track the tables that the current thread materializes within a ``with`` block.

    An operator cannot release tables that its result depends on. Tracking lets the caller release
    them once the result is written.
    """
    tables = []
    token = _trackers.set((*_trackers.get(), tables))
    try:
        yield tables
    finally:
        _trackers.reset(token)


class IterationState:
    """Materialized state of an iterative algorithm. Each new state releases the previous one."""

    def __init__(self):
        self.measured = {}
        self._stored = ()

    def advance(self, rows: DataFrame, **metrics: Column) -> DataFrame:
        """Materialize ``rows`` as the new state and store the metric values in ``measured``."""
        table, self.measured = materialize_with_metrics(rows, **metrics)
        release(*self._stored)
        self._stored = (table,)
        return table
