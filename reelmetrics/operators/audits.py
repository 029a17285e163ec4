"""Data quality audits for key integrity, duplicates, spelling variants, drift and late events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from reelmetrics.functions.instants import micros_between, utc_day
from reelmetrics.functions.text import normalize_spelling, normalize_title
from reelmetrics.operators.events import (
    event_rejection_reason,
    is_complete_tag_event,
    is_late,
)
from reelmetrics.operators.movies import movie_totals
from reelmetrics.operators.ratings import repartition_by_pair, rating_distribution
from reelmetrics.operators.relational import most_frequent, filter_not_null, union_all
from reelmetrics.operators.skew import Spread


def catalog_key_audit(
    movies: DataFrame, ratings: DataFrame, tags: DataFrame
) -> DataFrame:
    """Find missing or duplicate catalog ids and count the ratings and tags affected in joins."""
    all_identical = (F.min("title") == F.max("title")) & (
        F.min("genres") == F.max("genres")
    )
    listings = (
        filter_not_null(movies, "movie_id")
        .groupBy("movie_id")
        .agg(count("*").alias("listing_count"), all_identical.alias("all_alike"))
    )
    references = union_all(
        [
            ratings.select("movie_id", lit(True).alias("is_rating")),
            tags.select("movie_id", lit(True).alias("is_tag")),
        ]
    )
    reference_counts = (
        filter_not_null(references, "movie_id")
        .groupBy("movie_id")
        .agg(
            count("is_rating").alias("rating_count"), count("is_tag").alias("tag_count")
        )
    )
    count_cols = ["listing_count", "rating_count", "tag_count"]
    problem = (
        when(col("listing_count") == 0, "unlisted")
        .when(col("all_alike"), "repeated")
        .otherwise("conflicting")
    )
    return (
        listings.join(reference_counts, "movie_id", "full")
        .fillna(0, count_cols)
        .filter(col("listing_count") != 1)
        .select("movie_id", problem.alias("problem"), *count_cols)
    )


def repeated_ratings(ratings: DataFrame) -> DataFrame:
    """Return user-movie pairs with more than one rating, with their counts and rating range."""
    return (
        # Spark plans a distinct count as four consecutive aggregations.
        repartition_by_pair(ratings, passes=4)
        .groupBy("user_id", "movie_id")
        .agg(
            count("*").alias("rating_count"),
            count_distinct("rating").alias("value_count"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
        .filter(col("rating_count") > 1)
    )


def duplicate_titles(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Find titles with multiple ids, ignoring case and whitespace, and count each id's ratings."""
    listings = filter_not_null(movies, "movie_id").withColumn(
        "title_key", normalize_title("title")
    )
    titles = listings.select("title_key", "movie_id").distinct()
    shared_titles = (
        titles.groupBy("title_key")
        .agg(count("*").alias("id_count"))
        .filter(col("id_count") > 1)
    )
    duplicates = Spread.of(listings, "title_key").join(titles, shared_titles)
    return (
        Spread.of(listings, "movie_id")
        .join(duplicates, movie_totals(ratings), "left")
        .select("title_key", "movie_id", "id_count", "rating_count")
        .fillna(0, "rating_count")
    )


def spelling_variants(df: DataFrame, text_col: str) -> DataFrame:
    """Map values that differ only in case or whitespace to their most frequent spelling.

    ``df`` must have ``movie_id`` and the column named by ``text_col``, such as a tag or genre.
    """
    spelling_key = normalize_spelling(text_col).alias("spelling_key")
    occurrences = df.select("movie_id", spelling_key).filter(col("spelling_key") != "")
    spellings = df.groupBy(text_col).agg(count("*").alias("use_count"), spelling_key)
    preferred = (
        spellings.groupBy("spelling_key")
        .agg(
            count("*").alias("spelling_count"),
            most_frequent(text_col, "use_count").alias(f"preferred_{text_col}"),
        )
        .filter(col("spelling_count") > 1)
    )
    movie_counts = occurrences.groupBy("spelling_key").agg(
        count_distinct("movie_id").alias("group_movie_count")
    )
    return (
        Spread.of(occurrences, "spelling_key")
        .join(spellings, preferred.join(movie_counts, "spelling_key"))
        .select(text_col, f"preferred_{text_col}", "use_count", "group_movie_count")
    )


def rating_drift(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Compare stored and delivered rating distributions, with the shift in percentage points."""
    baseline = rating_distribution(stored).toDF("rating", "stored_count", "stored_pct")
    incoming = rating_distribution(delivered).toDF(
        "rating", "delivered_count", "delivered_pct"
    )
    pct_shift = F.round(col("delivered_pct") - col("stored_pct"), 2)
    return (
        baseline.join(incoming, "rating", "full")
        .fillna(0)
        .withColumn("pct_shift", pct_shift)
    )


def feed_audit(rating_events: DataFrame, tag_events: DataFrame) -> DataFrame:
    """Count unique, redelivered, invalid, late and early events per feed and UTC arrival day.

    An early event has an event time after its arrival time, which suggests clock skew.
    """
    return union_all(
        [
            _audit_feed_by_day(
                "ratings", rating_events, "rated_at", event_rejection_reason().isNull()
            ),
            _audit_feed_by_day(
                "tags", tag_events, "tagged_at", is_complete_tag_event()
            ),
        ]
    )


def _audit_feed_by_day(
    feed: str, events: DataFrame, event_time_col: str, is_valid: Column
) -> DataFrame:
    delay_micros = micros_between(event_time_col, "received_at")
    return (
        events.groupBy(
            "event_id", event_time_col, "received_at", is_valid.alias("is_valid")
        )
        .agg(count("*").alias("deliveries"))
        .groupBy(lit(feed).alias("feed"), utc_day("received_at").alias("received_day"))
        .agg(
            count("*").alias("event_count"),
            F.sum(col("deliveries") - 1).alias("redelivery_count"),
            count_if(~col("is_valid")).alias("invalid_count"),
            count_if(is_late(event_time_col)).alias("late_count"),
            count_if(delay_micros < 0).alias("early_count"),
            (F.max(delay_micros) / 1e6).alias("max_delay_seconds"),
        )
    )
