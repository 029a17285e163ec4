"""Append-only ingestion jobs that write plain Parquet tables, compatible with any reader."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit
from pyspark.sql.streaming import DataStreamWriter

from reelmetrics.functions.instants import time_bucket
from reelmetrics.operators.cleaning import clean_ratings
from reelmetrics.operators.events import (
    filter_invalid_events,
    is_late,
    rating_day,
    filter_valid_events,
)
from reelmetrics.sources import files
from reelmetrics.sources.tables import SCHEMAS, empty_table, table_path
from reelmetrics.sources.versioned import VersionedTable
from reelmetrics.streaming.job import LOG_ZONE_DURATION, EventJob, StreamJob

_IDS_PER_FILE = 2_000_000
_ARCHIVE_SCHEMA = (
    "event_id bigint, user_id bigint, movie_id bigint, rating float, "
    "rating_day date, is_late boolean"
)


class CleanRatings(StreamJob):
    """Clean raw rating files as they arrive and append them to the ``ratings`` table.

    The metadata log of Spark's file sink guarantees exactly-once writes.
    """

    def sink(self) -> DataStreamWriter:
        writer = clean_ratings(self.feed("ratings_raw")).writeStream.format("parquet")
        return writer.options(
            path=table_path(self.output_dir, "ratings"), compression="snappy"
        )

    def result(self) -> DataFrame:
        reader = self.spark.read.schema("user_id int, movie_id int, rating float")
        return reader.parquet(table_path(self.output_dir, "ratings"))


class RatingArchive(EventJob):
    """Write each rating event once: to ``archive`` by day if valid, otherwise to ``quarantine``.

    Output is partitioned by batch, so a replayed batch overwrites only its own partitions.
    """

    @cached_property
    def events(self) -> VersionedTable:
        zone = time_bucket("received_at", LOG_ZONE_DURATION)
        return self.table("events", SCHEMAS["rating_events"], zone=zone)

    def source(self) -> DataFrame:
        return self.feed("rating_events")

    def update(self, new_events: DataFrame, version: int) -> None:
        valid_events = filter_valid_events(new_events).select(
            "event_id", "user_id", "movie_id", "rating", rating_day(), is_late()
        )
        # Repartition by day and ID range to avoid a small file from every task for every day.
        # IDs are unique after deduplication, so this also splits arbitrarily large days.
        valid_events = valid_events.repartition(
            "rating_day", floor(col("event_id") / _IDS_PER_FILE)
        )
        self._land(valid_events, "archive", version, "rating_day")
        self._land(filter_invalid_events(new_events), "quarantine", version)

    def result(self) -> DataFrame:
        path = table_path(self.output_dir, "archive")
        empty_df = empty_table(self.spark, _ARCHIVE_SCHEMA)
        if not files.exists(self.spark, path):
            return empty_df
        return (
            self.spark.read.schema(_ARCHIVE_SCHEMA)
            .parquet(path)
            .select(empty_df.columns)
        )

    def _land(
        self, df: DataFrame, name: str, version: int, *partition_columns: str
    ) -> None:
        writer = df.withColumn("batch", lit(version)).write.partitionBy(
            *partition_columns, "batch"
        )
        writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            table_path(self.output_dir, name), mode="overwrite", compression="snappy"
        )
