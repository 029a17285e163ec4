"""Consistency of users' ratings across genres.

A user's mean rating per genre is rounded to two decimals, with each rating weighted by the genre's
occurrence count for its movie. The label is based on the unrounded difference of two such means.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    max_by,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
)

from reelmetrics.functions.scores import consistency_label
from reelmetrics.operators.catalog import genre_mentions, movie_genres, top_genres
from reelmetrics.operators.ratings import drop_null_ids, aggregate_per_user
from reelmetrics.operators.relational import filter_not_null, total
from reelmetrics.operators.skew import salted_join


def user_genre_consistency(
    ratings: DataFrame, movies: DataFrame, movie_counts: DataFrame | None = None
) -> DataFrame:
    """Return the mean ratings, gap and label for each user who rated both of the top two genres.

    Pass a materialized ``movie_id, rating_count`` table as ``movie_counts`` to save a ratings scan.
    """
    top_two_genres = top_genres(movies, 2)
    is_first = col("genre_rank") == 1
    is_second = col("genre_rank") == 2
    weights = (
        movie_genres(movies)
        .join(broadcast(top_two_genres), "genre")
        .groupBy("movie_id")
        .agg(
            count_if(is_first).alias("in_first"), count_if(is_second).alias("in_second")
        )
    )
    user_means = (
        salted_join(drop_null_ids(ratings), weights, "movie_id", counts=movie_counts)
        .groupBy("user_id")
        .agg(
            _weighted_mean("in_first").alias("genre1_avg"),
            _weighted_mean("in_second").alias("genre2_avg"),
        )
    )
    rating_gap = F.abs(col("genre1_avg") - col("genre2_avg"))
    return filter_not_null(user_means, "genre1_avg", "genre2_avg").select(
        "user_id",
        total(top_two_genres, min_by("genre", "genre_rank")).alias("genre1"),
        total(top_two_genres, max_by("genre", "genre_rank")).alias("genre2"),
        "genre1_avg",
        "genre2_avg",
        rating_gap.alias("rating_gap"),
        consistency_label(rating_gap).alias("consistency"),
    )


def consistency_distribution(consistency: DataFrame) -> DataFrame:
    """Count users per label in the output of :func:`user_genre_consistency`."""
    return consistency.groupBy("consistency").agg(count("*").alias("user_count"))


def genre_pair_consistency(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """For each genre pair, count the users who rated both, by consistency label.

    Ratings are first aggregated to one mean per user and genre, so comparisons per user are bounded
    by the number of genres rather than ratings. They are counted map-side without being shuffled.
    """

    def aggregate_genre_means(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("user_id", "genre")
            .agg(_weighted_mean("mentions").alias("mean"))
            .groupBy("user_id")
            .agg(sort_array(collect_list(struct("genre", "mean"))).alias("means"))
        )

    profiles = aggregate_per_user(
        ratings, drop_null_ids(ratings), genre_mentions(movies), aggregate_genre_means
    )
    remaining_genres = F.slice("means", col("place") + 2, size("means"))
    label = consistency_label(F.abs(col("a.mean") - col("b.mean")))
    return (
        profiles.select("means", posexplode("means").alias("place", "a"))
        .select("a", explode(remaining_genres).alias("b"))
        .groupBy(col("a.genre").alias("genre_a"), col("b.genre").alias("genre_b"))
        .agg(
            count("*").alias("user_count"),
            *(
                count_if(label == name).alias(f"{name}_users")
                for name in ("high", "fair", "low")
            ),
        )
    )


def _weighted_mean(weight_col: str) -> Column:
    weighted_sum = F.sum(col("rating").cast("double") * col(weight_col))
    return F.round(try_divide(weighted_sum, F.sum(weight_col)), 2)
