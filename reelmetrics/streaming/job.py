"""Base classes for streaming jobs: file sources, deduplication, checkpoints and result tables.

A job stores all state in tables under its output directory instead of Spark's state store, and
resumes when restarted on that directory. Spark replays at most the last batch, and table commits
are idempotent per batch number. A batch reads only the table zones that it affects.
"""

import posixpath
from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from reelmetrics import settings
from reelmetrics.functions.instants import time_bucket
from reelmetrics.operators.events import filter_valid_events
from reelmetrics.sources import files
from reelmetrics.sources.tables import SCHEMAS, read_table, table_path
from reelmetrics.sources.versioned import VersionedTable

# Time range covered by each zone of an event log.
LOG_ZONE_DURATION = timedelta(hours=1)

_BATCH_BYTES_PER_PARTITION = 64 << 20


@dataclass(frozen=True)
class StreamOptions:
    """Streaming job options. Results do not depend on these, on delays or on arrival order.

    ``interval``
        Trigger interval, such as ``"1 minute"``. If unset, the job processes the available data and
        stops.
    ``files_per_batch``
        Maximum files per batch. If unset, a batch reads 64 MB of files per shuffle partition.
    """

    interval: str | None = None
    files_per_batch: int | None = None


class StreamJob(ABC):
    """Base job that streams from ``data_dir`` and maintains its results in ``output_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, output_dir: str, **options):
        self.spark = spark
        self.data_dir = data_dir
        self.output_dir = output_dir
        self.options = StreamOptions(**options)

    @abstractmethod
    def sink(self) -> DataStreamWriter:
        """Return the configured stream writer, ready to start."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def run(self) -> DataFrame:
        """Run the streaming query until it terminates and return the result."""
        interval = self.options.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint = files.join_path(
            self.output_dir, "_checkpoints", type(self).__name__
        )
        query = (
            self.sink()
            .trigger(**trigger)
            .option("checkpointLocation", checkpoint)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def feed(self, name: str) -> DataFrame:
        """Read a table as a Parquet file stream."""
        path = table_path(self.data_dir, name)
        if files.is_file(self.spark, path):
            # The file source requires a directory or glob, so match a single file with a glob.
            parent_dir, file_name = posixpath.split(path)
            path = files.join_path(parent_dir, f"{{{file_name}}}")
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if self.options.files_per_batch:
            reader.option("maxFilesPerTrigger", self.options.files_per_batch)
        else:
            num_partitions = settings.shuffle_partitions(self.spark)
            reader.option(
                "maxBytesPerTrigger", num_partitions * _BATCH_BYTES_PER_PARTITION
            )
        # By default Spark skips a new file whose timestamp is a week behind the newest one.
        return reader.option("maxFileAge", "36500d").parquet(path)


class TableJob(StreamJob):
    """Base job that merges each micro-batch into versioned tables."""

    def __init__(self, spark: SparkSession, data_dir: str, output_dir: str, **options):
        super().__init__(spark, data_dir, output_dir, **options)
        self._tables: list[VersionedTable] = []

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming DataFrame to process."""

    @abstractmethod
    def take(self, batch_df: DataFrame, version: int) -> None:
        """Process a batch and commit it as ``version``. Batch versions start at 1."""

    def start_tables(self) -> None:
        """Commit any initial table contents as version 0, unless already committed."""

    def sink(self) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.take(batch_df, batch_id + 1)
            for table in self._tables:
                table.retire()

        self.start_tables()
        return self.source().writeStream.foreachBatch(process_batch)

    def stored(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def table(
        self, name: str, schema: str, *key_columns: str, zone: Column | None = None
    ) -> VersionedTable:
        path = files.join_path(self.output_dir, name)
        self._tables.append(
            VersionedTable(self.spark, path, schema, key_columns, zone=zone)
        )
        return self._tables[-1]


class EventJob(TableJob):
    """Base job that processes each event (by default, valid ratings) exactly once, however late.

    Duplicate events are identical in all columns, so they fall in the same zone of the event log.
    """

    @cached_property
    def events(self) -> VersionedTable:
        return self.table(
            "events",
            SCHEMAS["rating_events"],
            zone=time_bucket("rated_at", LOG_ZONE_DURATION),
        )

    def source(self) -> DataFrame:
        return filter_valid_events(self.feed("rating_events"))

    def identity(self) -> list[str]:
        """Return the columns of the deduplication key."""
        return ["event_id"]

    @abstractmethod
    def update(self, new_events: DataFrame, version: int) -> None:
        """Update the results with new events, which are already deduplicated and stored."""

    def take(self, batch_df: DataFrame, version: int) -> None:
        seen_keys = self.events.read(before=version, near=batch_df).select(
            self.identity()
        )
        new_events = batch_df.distinct().join(seen_keys, self.identity(), "left_anti")
        self.update(self.events.upsert(new_events, version), version)


def apply_increments(
    table: VersionedTable, increments: DataFrame, version: int
) -> DataFrame:
    """Add ``increments`` to the totals by key, commit ``version`` and return the upserted rows."""
    measures = [column for column in increments.columns if column not in table.key]
    previous = table.read(before=version, near=increments)
    previous = previous.select(*table.key, struct(*measures).alias("previous"))
    totals = increments.join(previous, table.key, "left").select(
        *table.key,
        *(
            (col(name) + zeroifnull(f"previous.{name}")).alias(name)
            for name in measures
        ),
    )
    return table.upsert(totals, version)
