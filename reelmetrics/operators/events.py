"""Validation and event-time rules for the live feeds, shared by streaming and batch jobs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, struct, when

from reelmetrics.functions.instants import to_micros, micros_between, utc_day
from reelmetrics.functions.scores import MAX_RATING, MIN_RATING

LATE_ARRIVAL_THRESHOLD = timedelta(hours=1)
_REQUIRED_FIELDS = ("user_id", "movie_id", "rated_at", "rating")


def event_rejection_reason() -> Column:
    """Return the first validation failure of a rating event, or null if it is valid."""
    return coalesce(
        *(when(isnull(field), f"missing_{field}") for field in _REQUIRED_FIELDS),
        when(~col("rating").between(MIN_RATING, MAX_RATING), "rating_out_of_range"),
    )


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return the valid rating events. Redelivered events are not deduplicated."""
    return events.filter(event_rejection_reason().isNull())


def filter_invalid_events(events: DataFrame) -> DataFrame:
    """Return the invalid rating events with their rejection ``reason``."""
    return events.withColumn("reason", event_rejection_reason()).filter(
        col("reason").isNotNull()
    )


def is_complete_tag_event() -> Column:
    """Check that a tag event has a user id, movie id and timestamp. The tag itself may be null."""
    return isnotnull("user_id") & isnotnull("movie_id") & isnotnull("tagged_at")


def rating_day() -> Column:
    """Return the UTC date of ``rated_at``."""
    return utc_day("rated_at").alias("rating_day")


def is_late(event_time_column: str = "rated_at") -> Column:
    """Check whether an event arrived more than ``LATE_ARRIVAL_THRESHOLD`` after its event time."""
    return (
        micros_between(event_time_column, "received_at")
        > to_micros(LATE_ARRIVAL_THRESHOLD)
    ).alias("is_late")


def latest_event_agg() -> Column:
    """Aggregate to the latest rating as ``newest``, breaking ties by the highest ``event_id``."""
    return F.max(struct("rated_at", "event_id", "rating")).alias("newest")
