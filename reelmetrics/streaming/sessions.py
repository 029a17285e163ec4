"""Sessionize each user's ratings, starting a new session after a gap of more than 30 minutes.

Spark's built-in session windows require a watermark, which would drop late events, and shuffle all
of a user's events to one task. Instead, each batch is pre-aggregated to one time span per user and
30-minute bucket, since those events always share a session. Only spans and stored sessions are
sorted, so even the most active user contributes at most 48 spans per day to a task.
"""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    sequence,
    struct,
    timestamp_micros,
    when,
)

from reelmetrics.functions.instants import (
    to_micros,
    micros_between,
    shift_timestamp,
    time_bucket,
)
from reelmetrics.operators.relational import union_all
from reelmetrics.operators.skew import salted_join
from reelmetrics.sources.versioned import VersionedTable
from reelmetrics.streaming.job import EventJob

SESSION_GAP = timedelta(minutes=30)
# Sessions are looked up by start time; the rare ones longer than this share a dedicated zone.
_LONG_SESSION_THRESHOLD = timedelta(hours=6)
_LONG_SESSION_ZONE = -(2**62)
_SPAN_COLUMNS = ["user_id", "first_rated_at", "last_rated_at"]


class RatingSessions(EventJob):
    """Maintain user sessions, including open ones. Late events extend or merge stored sessions."""

    @cached_property
    def sessions(self) -> VersionedTable:
        schema = (
            "user_id bigint, first_rated_at timestamp, last_rated_at timestamp, "
            "rating_count bigint, movie_count bigint, mean_rating double"
        )
        is_short = micros_between("first_rated_at", "last_rated_at") <= to_micros(
            _LONG_SESSION_THRESHOLD
        )
        zone = when(is_short, time_bucket("first_rated_at", _LONG_SESSION_THRESHOLD))
        zone = zone.otherwise(_LONG_SESSION_ZONE)
        return self.table("rating_sessions", schema, *_SPAN_COLUMNS, zone=zone)

    def update(self, new_events: DataFrame, version: int) -> None:
        """Recompute and upsert the sessions affected by new events."""
        user_ids = new_events.select("user_id").distinct()
        stored_sessions = self.sessions.read(
            before=version, among=user_ids, near=_candidate_spans(new_events)
        )
        changed_spans = _changed_spans(new_events, stored_sessions).persist()
        try:
            lookup_times = changed_spans.select(_time_buckets().alias("slot")).select(
                timestamp_micros(col("slot") * to_micros(SESSION_GAP)).alias("rated_at")
            )
            events = self.events.read(before=version, near=lookup_times).union(
                new_events
            )
            superseded_keys = changed_spans.select(inline("absorbed"))
            self.sessions.upsert(
                _aggregate_sessions(events, changed_spans),
                version,
                deleted=superseded_keys,
            )
        finally:
            changed_spans.unpersist()

    def result(self) -> DataFrame:
        return self.sessions.read()


def _candidate_spans(new_events: DataFrame) -> DataFrame:
    """Return lookup spans for zones that may hold a session within ``SESSION_GAP`` of an event."""
    offsets = [-SESSION_GAP - _LONG_SESSION_THRESHOLD, -SESSION_GAP, SESSION_GAP]
    starts = explode(
        array(*(shift_timestamp("rated_at", offset) for offset in offsets))
    )
    ends = explode(
        array(
            "first_rated_at",
            shift_timestamp("first_rated_at", 2 * _LONG_SESSION_THRESHOLD),
        )
    )
    return new_events.select(starts.alias("first_rated_at")).withColumn(
        "last_rated_at", ends
    )


def _time_buckets() -> Column:
    """Explode a span into the 30-minute buckets that it overlaps."""
    return explode(
        sequence(*(time_bucket(bound, SESSION_GAP) for bound in _SPAN_COLUMNS[1:]))
    )


def _changed_spans(new_events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the spans of sessions with new events, listing superseded spans in ``absorbed``."""
    new_spans = new_events.groupBy(
        "user_id", time_bucket("rated_at", SESSION_GAP).alias("slot")
    ).agg(
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )
    stored_spans = sessions.select(
        *_SPAN_COLUMNS, struct(*_SPAN_COLUMNS).alias("stored_span")
    )
    user_window = Window.partitionBy("user_id").orderBy("first_rated_at")
    max_prior_end = F.max("last_rated_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        union_all([new_spans, stored_spans])
        .withColumn(
            "after_gap",
            micros_between(max_prior_end, "first_rated_at") > to_micros(SESSION_GAP),
        )
        .withColumn("visit", count_if("after_gap").over(user_window))
        .groupBy("user_id", "visit")
        .agg(
            F.min("first_rated_at").alias("first_rated_at"),
            F.max("last_rated_at").alias("last_rated_at"),
            count("slot").alias("fresh_spans"),
            collect_list("stored_span").alias("absorbed"),
        )
        .filter(col("fresh_spans") > 0)
    )


def _aggregate_sessions(events: DataFrame, spans: DataFrame) -> DataFrame:
    """Join events to spans on user and 30-minute bucket, then aggregate each session."""
    bucketed_events = events.withColumn("slot", time_bucket("rated_at", SESSION_GAP))
    bucketed_spans = spans.select(*_SPAN_COLUMNS, _time_buckets().alias("slot"))
    return (
        salted_join(bucketed_events, bucketed_spans, "user_id", "slot")
        .groupBy(*_SPAN_COLUMNS)
        .agg(
            count("*").alias("rating_count"),
            count_distinct("movie_id").alias("movie_count"),
            avg("rating").alias("mean_rating"),
        )
    )
