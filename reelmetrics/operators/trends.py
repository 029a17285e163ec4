"""Audience trends in the live rating feed. Days and weeks are in UTC."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_diff,
    desc,
    sqrt,
    trunc,
    zeroifnull,
)

from reelmetrics.operators.events import rating_day, filter_valid_events
from reelmetrics.operators.movies import movie_totals
from reelmetrics.operators.ratings import mean_rating, rating_totals
from reelmetrics.operators.relational import top_per_group, total
from reelmetrics.sources.scratch import materialize


def rater_retention(events: DataFrame) -> DataFrame:
    """Compute weekly cohort retention, grouping users by the week of their first live rating.

    Weeks start on Monday. Both windows have at most one row per calendar week in each partition.
    """
    first_week = F.min("week").over(Window.partitionBy("user_id"))
    weeks_later = (date_diff("week", "first_week") / 7).cast("int").alias("weeks_later")
    cohort_size = F.max("user_count").over(Window.partitionBy("first_week"))
    return (
        filter_valid_events(events)
        .select("user_id", trunc(rating_day(), "week").alias("week"))
        .distinct()
        .withColumn("first_week", first_week)
        .groupBy("first_week", weeks_later)
        .agg(count("*").alias("user_count"))
        .withColumn("retained_share", col("user_count") / cohort_size)
    )


def rising_movies(events: DataFrame, ratings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's movies whose live rating count most exceeds their historical share.

    ``surge`` is that excess in Poisson standard deviations, with 1 added to the variance to keep it
    finite for unseen movies. A ``mean_rating`` far from ``stored_mean`` suggests a rating campaign.
    """
    valid_events = filter_valid_events(events).select(
        "event_id", "movie_id", "rating", rating_day()
    )
    daily_movie_totals = materialize(
        rating_totals(valid_events.distinct(), "rating_day", "movie_id")
    )
    # One row per calendar day, so small enough to broadcast.
    daily_counts = daily_movie_totals.groupBy("rating_day").agg(
        F.sum("rating_count").alias("day_count")
    )
    historical_totals = movie_totals(ratings)
    baseline = historical_totals.select(
        "movie_id",
        (col("rating_count") / total(historical_totals, F.sum("rating_count"))).alias(
            "usual_share"
        ),
        mean_rating().alias("stored_mean"),
    )
    expected = col("day_count") * zeroifnull("usual_share")
    surge = F.round((col("rating_count") - expected) / sqrt(expected + 1), 6)
    trending = (
        daily_movie_totals.join(broadcast(daily_counts), "rating_day")
        .join(baseline, "movie_id", "left")
        .withColumn("surge", surge)
        .filter(col("surge") > 0)
    )
    ranked = top_per_group(
        trending, "rating_day", [desc("surge"), "movie_id"], top_n, "movie_rank"
    )
    return ranked.select(
        "rating_day",
        "movie_rank",
        "movie_id",
        "rating_count",
        "surge",
        mean_rating(),
        "stored_mean",
    )
