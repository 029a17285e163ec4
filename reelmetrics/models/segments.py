"""Segment users by the genre distribution of the movies they rate."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_if,
    inline,
    posexplode,
    sort_array,
    struct,
    transform,
)

from reelmetrics.models.clustering import cluster, sparse_vector
from reelmetrics.operators.catalog import catalog_entries, movie_genres
from reelmetrics.operators.ratings import aggregate_per_user, rated_pairs
from reelmetrics.operators.relational import with_row_number
from reelmetrics.operators.skew import Spread
from reelmetrics.sources.scratch import materialize, materialize_and_count, release


class Segmentation(NamedTuple):
    """``members`` has ``user_id, movie_count, segment``; ``mixes`` has segment sizes and genre shares."""

    members: DataFrame
    mixes: DataFrame


def taste_segments(
    ratings: DataFrame, movies: DataFrame, count: int = 8, min_movies: int = 10
) -> Segmentation:
    """Run k-means on the genre shares of users who rated at least ``min_movies`` movies.

    The vectors are sparse, so misspelled genres in the catalog don't inflate unrelated users' rows.
    """
    genre_index, genre_count = materialize_and_count(
        with_row_number(
            movie_genres(movies).select("genre").distinct().sort("genre"), "number"
        )
    )
    shares = _genre_shares(ratings, movies, genre_index).filter(
        col("movie_count") >= min_movies
    )
    vector = sparse_vector(genre_count + 1, col("shares.number"), col("shares.share"))
    # K-means samples initial centroids by row position, which must not depend on upstream task sizes.
    shares = shares.hint("rebalance", "user_id").sortWithinPartitions("user_id")
    points = materialize(shares.withColumn("vector", vector))
    release(genre_index)
    members, _ = cluster(points, col("vector"), count, "segment", max_iterations=40)
    segment_sizes = members.groupBy("segment").agg(F.count("*").alias("user_count"))
    segment_profiles = (
        members.select("segment", inline("shares"))
        .groupBy("segment", "genre")
        .agg(F.sum("share").alias("share"))
        .join(broadcast(segment_sizes), "segment")
        .selectExpr("segment", "user_count", "genre", "share / user_count AS share")
    )
    return Segmentation(
        members.select("user_id", "movie_count", "segment"), segment_profiles
    )


def _genre_shares(
    ratings: DataFrame, movies: DataFrame, genre_index: DataFrame
) -> DataFrame:
    """Return each user's count of distinct rated movies with a genre, and ``shares`` summing to 1.

    ``shares`` is an array of ``number, genre, share`` structs, sorted by ``genre_index`` number.
    """
    exploded_genres = catalog_entries(movies).select(
        "movie_id", posexplode("genres").alias("place", "genre")
    )
    genres = Spread.of(movie_genres(movies), "genre").join(exploded_genres, genre_index)

    def normalize_count(entry: Column) -> Column:
        return entry.withField("share", entry["movies"] / col("mentions")).dropFields(
            "movies"
        )

    def aggregate_shares(df: DataFrame) -> DataFrame:
        is_first_genre = col("place") == 0
        return (
            df.groupBy("user_id", "number", "genre")
            .agg(
                F.count("*").alias("movies"),
                count_if(is_first_genre).alias("as_first_genre"),
            )
            .groupBy("user_id")
            .agg(
                F.sum("as_first_genre").alias("movie_count"),
                F.sum("movies").alias("mentions"),
                sort_array(collect_list(struct("number", "genre", "movies"))).alias(
                    "counts"
                ),
            )
            .select(
                "user_id",
                "movie_count",
                transform("counts", normalize_count).alias("shares"),
            )
        )

    return aggregate_per_user(ratings, rated_pairs(ratings), genres, aggregate_shares)
