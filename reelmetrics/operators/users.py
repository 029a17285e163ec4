"""User activity and genre preference metrics.

All ratings with a null user id are treated as a single user. The ``activity`` parameter is always
the output of :func:`user_activity`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
)

from reelmetrics.functions.scores import percent
from reelmetrics.operators.catalog import genre_mentions
from reelmetrics.operators.ratings import aggregate_per_user


def user_activity(ratings: DataFrame) -> DataFrame:
    """Return the ``rating_count`` for each ``user_id``."""
    return ratings.groupBy("user_id").agg(count("*").alias("rating_count"))


def top_active_users(activity: DataFrame, top_n: int = 50) -> DataFrame:
    """Return the users with the most ratings, breaking ties by ascending id with nulls last."""
    return activity.orderBy(desc("rating_count"), asc_nulls_last("user_id")).limit(
        top_n
    )


def top_decile_contribution(activity: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Return one row with the count and rating share of the most active ``fraction`` of users."""
    top_user_count = greatest(floor(col("all_users") * fraction), lit(1))
    top_users_in_bin = greatest(
        least("last_place", top_user_count) - col("places_before"), lit(0)
    )
    share = percent(F.sum(top_users_in_bin * col("ratings_each")), F.max("all_ratings"))
    return _activity_histogram(activity).agg(
        coalesce(F.max(top_user_count), lit(1)).alias("top_user_count"),
        share.alias("contribution_pct"),
    )


def activity_deciles(activity: DataFrame) -> DataFrame:
    """Return user and rating counts per activity decile, where decile 1 is the most active."""
    decile_start = expr("(decile - 1) * all_users div 10")
    decile_end = expr("decile * all_users div 10")
    deciles = (
        _activity_histogram(activity)
        .withColumn("decile", explode(sequence(lit(1), lit(10))))
        .withColumn(
            "users",
            least("last_place", decile_end) - greatest("places_before", decile_start),
        )
        .filter(col("users") > 0)
        .groupBy("decile", "all_ratings")
        .agg(
            F.sum("users").alias("user_count"),
            F.sum(col("users") * col("ratings_each")).alias("rating_count"),
            F.min("ratings_each").alias("min_ratings"),
            F.max("ratings_each").alias("max_ratings"),
        )
    )
    running_total = F.sum("rating_count").over(Window.orderBy("decile"))
    return deciles.withColumn(
        "cumulative_share", running_total / col("all_ratings")
    ).drop("all_ratings")


def user_genre_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count ratings per user and genre. A genre listed repeatedly for a movie counts each time."""

    def count_by_genre(df: DataFrame) -> DataFrame:
        return df.groupBy("user_id", "genre").agg(
            F.sum("mentions").alias("rating_count")
        )

    return aggregate_per_user(
        ratings,
        ratings.select("user_id", "movie_id"),
        genre_mentions(movies),
        count_by_genre,
    )


def top_user_genre_preference(
    ratings: DataFrame, activity: DataFrame, movies: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return :func:`user_genre_counts` for the most active users.

    The null user counts towards ``top_n`` but produces no rows. Ratings are filtered and aggregated
    first, so at most ``top_n`` rows per movie are joined with the catalog.
    """
    top_users = top_active_users(activity, top_n).select("user_id")
    return (
        ratings.join(broadcast(top_users), "user_id", "left_semi")
        .groupBy("user_id", "movie_id")
        .agg(count("*").alias("times_rated"))
        .join(genre_mentions(movies), "movie_id")
        .groupBy("user_id", "genre")
        .agg(F.sum(col("times_rated") * col("mentions")).alias("rating_count"))
    )


def preference_coverage(preference: DataFrame) -> DataFrame:
    """Return one row with the number of distinct users in :func:`top_user_genre_preference`."""
    return preference.agg(count_distinct("user_id").alias("user_count"))


def _activity_histogram(activity: DataFrame) -> DataFrame:
    """Return one row per distinct rating count, with the range of ranks that its users occupy.

    N ratings produce at most sqrt(2N) bins, so the window is small and users are never sorted.
    """
    user_count = col("level_users")
    descending_window = Window.orderBy(desc("ratings_each"))
    unbounded_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        activity.groupBy(col("rating_count").alias("ratings_each"))
        .agg(count("*").alias("level_users"))
        .withColumns(
            {
                "last_place": F.sum(user_count).over(descending_window),
                "all_users": F.sum(user_count).over(unbounded_window),
                "all_ratings": F.sum(user_count * col("ratings_each")).over(
                    unbounded_window
                ),
            }
        )
        .withColumn("places_before", col("last_place") - user_count)
    )
