"""Streaming jobs that process tag events."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, xxhash64

from reelmetrics.functions.instants import (
    to_micros,
    micros_between,
    shift_timestamp,
    time_bucket,
)
from reelmetrics.functions.text import sanitize_tag
from reelmetrics.operators.events import is_complete_tag_event, filter_valid_events
from reelmetrics.operators.movies import movie_rating_stats
from reelmetrics.operators.relational import filter_not_null, union_all
from reelmetrics.operators.skew import salted_join
from reelmetrics.operators.tags import (
    preference_from_totals,
    rated_movie_tags,
    tag_sets,
    tag_totals,
)
from reelmetrics.sources.versioned import VersionedTable
from reelmetrics.streaming.job import EventJob, TableJob, apply_increments

MATCH_TOLERANCE = timedelta(hours=1)


class TagRatingPreference(TableJob):
    """Maintain the mean movie rating per common tag, from historical and cleaned streamed tags.

    Only new (movie, tag) pairs affect the result, so the table of known pairs also deduplicates
    redeliveries and no event IDs are stored. Movie means are fixed when the job first starts.
    """

    @cached_property
    def means(self) -> VersionedTable:
        schema = "movie_id bigint, avg_rating double"
        return self.table("movie_means", schema, zone=col("movie_id"))

    @cached_property
    def pairs(self) -> VersionedTable:
        schema = "movie_id bigint, tag string, avg_rating double"
        return self.table("rated_movie_tags", schema, zone=xxhash64("movie_id", "tag"))

    @cached_property
    def totals(self) -> VersionedTable:
        schema = "tag string, movie_count bigint, hundredths bigint"
        return self.table("tag_totals", schema, "tag", zone=xxhash64("tag"))

    @cached_property
    def preference(self) -> VersionedTable:
        schema = "tag string, avg_rating double, movie_count bigint"
        return self.table("tag_rating_preference", schema, "tag")

    def start_tables(self) -> None:
        if not self.preference.versions:
            self.means.replace(movie_rating_stats(self.stored("ratings")), 0)
            self._add(rated_movie_tags(self.stored("movie_tags"), self.means.read()), 0)

    def source(self) -> DataFrame:
        events = filter_not_null(self.feed("tag_events"), "user_id", "movie_id")
        return events.select("movie_id", sanitize_tag("tag").alias("tag"))

    def take(self, batch_df: DataFrame, version: int) -> None:
        batch_pairs = tag_sets(batch_df)
        existing_pairs = self.pairs.read(
            before=version, among=batch_pairs, near=batch_pairs
        )
        new_pairs = batch_pairs.join(existing_pairs, batch_pairs.columns, "left_anti")
        self._add(
            new_pairs.join(self.means.read(near=batch_pairs), "movie_id"), version
        )

    def result(self) -> DataFrame:
        return self.preference.read()

    def _add(self, new_pairs: DataFrame, version: int) -> None:
        updated_totals = apply_increments(
            self.totals, tag_totals(self.pairs.upsert(new_pairs, version)), version
        )
        self.preference.upsert(preference_from_totals(updated_totals), version)


class TagsWithRatings(EventJob):
    """Left join tag events to ratings with the same user and movie, at most one hour apart.

    An unmatched tag is written immediately with null rating columns, and that row is retracted if
    a match arrives, however late. A stream-stream join would need to keep both streams in state to
    do this. Instead, past events are logged to Parquet and read only around new event timestamps.
    """

    @cached_property
    def events(self) -> VersionedTable:
        schema = (
            "is_tag boolean, event_id bigint, user_id bigint, movie_id bigint, "
            "happened_at timestamp, tag string, rating float"
        )
        return self.table(
            "events", schema, zone=time_bucket("happened_at", MATCH_TOLERANCE)
        )

    @cached_property
    def matches(self) -> VersionedTable:
        schema = (
            "tag_event_id bigint, rating_event_id bigint, user_id bigint, movie_id bigint, "
            "tag string, rating float"
        )
        return self.table(
            "tags_with_ratings", schema, "tag_event_id", "rating_event_id"
        )

    def source(self) -> DataFrame:
        tags = self.feed("tag_events").filter(is_complete_tag_event())
        ratings = filter_valid_events(self.feed("rating_events"))
        return union_all(
            stream.withColumnRenamed(time_column, "happened_at").withColumn(
                "is_tag", lit(is_tag)
            )
            for stream, time_column, is_tag in [
                (tags, "tagged_at", True),
                (ratings, "rated_at", False),
            ]
        )

    def identity(self) -> list[str]:
        return ["is_tag", "event_id"]

    def result(self) -> DataFrame:
        return self.matches.read()

    def update(self, new_events: DataFrame, version: int) -> None:
        shifted_times = array(
            *(
                shift_timestamp("happened_at", sign * MATCH_TOLERANCE)
                for sign in (-1, 0, 1)
            )
        )
        lookup_times = new_events.select(explode(shifted_times).alias("happened_at"))
        past_events = self.events.read(before=version, near=lookup_times)
        new_matches = _find_new_matches(new_events, past_events).persist()
        try:
            unmatched_tags = (
                new_events.filter("is_tag")
                .withColumnRenamed("event_id", "tag_event_id")
                .join(
                    new_matches.select("tag_event_id").distinct(),
                    "tag_event_id",
                    "left_anti",
                )
            )
            retracted_keys = (
                new_matches.filter("tag_is_past")
                .selectExpr("tag_event_id", "CAST(NULL AS bigint) AS rating_event_id")
                .distinct()
            )
            self.matches.upsert(
                union_all([new_matches, unmatched_tags]),
                version,
                deleted=retracted_keys,
            )
        finally:
            new_matches.unpersist()


def _find_new_matches(new_events: DataFrame, past_events: DataFrame) -> DataFrame:
    """Return the matching (tag, rating) pairs that include at least one new event.

    Each join has one side from the current batch, so past events are never rejoined to each other.
    """
    new_tag_matches = _join_tags_to_ratings(
        tags_in=new_events, ratings_in=past_events.union(new_events)
    )
    past_tag_matches = _join_tags_to_ratings(tags_in=past_events, ratings_in=new_events)
    return union_all(
        [new_tag_matches, past_tag_matches.withColumn("tag_is_past", lit(True))]
    )


def _join_tags_to_ratings(tags_in: DataFrame, ratings_in: DataFrame) -> DataFrame:
    """Join the tag events in ``tags_in`` to the matching rating events in ``ratings_in``.

    A tag's two-hour match window overlaps two fixed two-hour buckets. Including the bucket in the
    join key avoids comparing each tag with the user's entire rating history for that movie.
    """
    bucket_duration = 2 * MATCH_TOLERANCE
    first_bucket = time_bucket(
        shift_timestamp("happened_at", -MATCH_TOLERANCE), bucket_duration
    )
    tags = tags_in.filter("is_tag").select(
        "user_id",
        "movie_id",
        explode(array(first_bucket, first_bucket + 1)).alias("slot"),
        col("event_id").alias("tag_event_id"),
        col("happened_at").alias("tagged_at"),
        "tag",
    )
    ratings = ratings_in.filter("NOT is_tag").select(
        "user_id",
        "movie_id",
        time_bucket("happened_at", bucket_duration).alias("slot"),
        col("event_id").alias("rating_event_id"),
        col("happened_at").alias("rated_at"),
        "rating",
    )
    within_tolerance = F.abs(micros_between("tagged_at", "rated_at")) <= to_micros(
        MATCH_TOLERANCE
    )
    return salted_join(ratings, tags, "user_id", "movie_id", "slot").filter(
        within_tolerance
    )
