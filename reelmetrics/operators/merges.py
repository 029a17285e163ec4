"""Compute the changes that an incoming batch or event feed makes to a stored table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, try_divide, when

from reelmetrics.operators.cleaning import clean_movies
from reelmetrics.operators.events import latest_event_agg, filter_valid_events
from reelmetrics.operators.movies import movie_totals
from reelmetrics.operators.relational import filter_not_null
from reelmetrics.operators.skew import salted_join
from reelmetrics.sources.scratch import materialize


def prepare_incoming_listings(raw_movies: DataFrame) -> DataFrame:
    """Clean incoming catalog listings, dropping null ids and removing exact duplicates."""
    return filter_not_null(clean_movies(raw_movies), "movie_id").distinct()


def get_rating_upserts(events: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the latest valid event per user and movie, if newer than any existing rating.

    Each row gets a ``row_status``. ``existing`` has the ``rated_at`` and ``event_id`` of the event
    that set each rating, or nulls. It is only semi-joined to the event keys, so it is not shuffled
    as long as those are small enough to broadcast.
    """
    keys = ["user_id", "movie_id"]
    latest_events = materialize(
        filter_valid_events(events).groupBy(*keys).agg(latest_event_agg())
    )
    latest_existing = (
        salted_join(existing, latest_events.select(*keys), *keys, how="left_semi")
        .groupBy(*keys)
        .agg(latest_event_agg().alias("stored"))
    )
    status = when(isnull("stored"), "inserted").otherwise("updated").alias("row_status")
    joined = latest_events.join(latest_existing, keys, "left")
    return joined.filter("stored IS NULL OR newest > stored").select(
        *keys, "newest.*", status
    )


def with_row_status(incoming: DataFrame, existing: DataFrame, *keys: str) -> DataFrame:
    """Mark each incoming row as ``updated`` if its key is in ``existing``, else as ``inserted``.

    The existing keys are only semi-joined to the incoming keys, so they are not shuffled as long as
    the incoming keys are small enough to broadcast.
    """
    incoming = materialize(incoming)
    matched_keys = (
        salted_join(
            existing.select(*keys),
            incoming.select(*keys).distinct(),
            *keys,
            how="left_semi"
        )
        .distinct()
        .withColumn("row_status", lit("updated"))
    )
    return salted_join(incoming, matched_keys, *keys, how="left").fillna(
        "inserted", "row_status"
    )


def merge_into_totals(totals: DataFrame, new_ratings: DataFrame) -> DataFrame:
    """Merge new ratings into per-movie totals, reporting the number added and the previous mean."""
    new_totals = movie_totals(new_ratings).toDF("movie_id", "new_count", "new_sum")
    return (
        totals.select("movie_id", "rating_count", "rating_sum")
        .join(new_totals, "movie_id", "full")
        .fillna(0)
        .select(
            "movie_id",
            (col("rating_count") + col("new_count")).alias("rating_count"),
            (col("rating_sum") + col("new_sum")).alias("rating_sum"),
            "new_count",
            try_divide("rating_sum", "rating_count").alias("previous_mean"),
        )
    )
