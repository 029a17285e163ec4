"""Movie catalog transformations and genre aggregations.

The catalog may contain duplicate movies and duplicate genres per movie. Genres use exact matching.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    desc,
    explode,
    explode_outer,
    row_number,
    sort_array,
)

from reelmetrics.functions.scores import percent
from reelmetrics.functions.text import split_genres, release_year
from reelmetrics.operators.relational import filter_not_null, total


def movie_genres(movies: DataFrame) -> DataFrame:
    """Explode the catalog into one ``movie_id, genre`` row per occurrence, keeping duplicates."""
    return movies.select("movie_id", explode(split_genres("genres")).alias("genre"))


def genre_mentions(movies: DataFrame) -> DataFrame:
    """Return one ``movie_id, genre, mentions`` row per non-null movie id and genre.

    Joining to this avoids fan-out for movies with many catalog rows and many ratings. Weight by
    ``mentions`` where duplicates should count.
    """
    return (
        movie_genres(filter_not_null(movies, "movie_id"))
        .groupBy("movie_id", "genre")
        .agg(F.count("*").alias("mentions"))
    )


def catalog_entries(movies: DataFrame) -> DataFrame:
    """Return one row per non-null movie id: minimum title, that title's year and sorted genres."""
    return (
        filter_not_null(movies, "movie_id")
        .select(
            "movie_id", "title", explode_outer(split_genres("genres")).alias("genre")
        )
        .groupBy("movie_id")
        .agg(
            F.min("title").alias("title"),
            sort_array(collect_set("genre")).alias("genres"),
        )
        .select(
            "movie_id", "title", release_year("title").alias("release_year"), "genres"
        )
    )


def top_genres(movies: DataFrame, count: int = 2) -> DataFrame:
    """Return the most frequent genres with their rank, breaking ties by ascending name."""
    order = [desc("occurrences"), "genre"]
    top_counts = (
        movie_genres(movies)
        .groupBy("genre")
        .agg(F.count("*").alias("occurrences"))
        .orderBy(*order)
        .limit(count)
    )
    return top_counts.select(
        row_number().over(Window.orderBy(*order)).alias("genre_rank"), "*"
    )


def genre_distribution(movies: DataFrame) -> DataFrame:
    """Count distinct movies per genre, and express that as a percentage of all catalog rows."""
    return (
        movie_genres(movies)
        .groupBy("genre")
        .agg(count_distinct("movie_id").alias("movie_count"))
        .withColumn("pct", percent(col("movie_count"), total(movies, F.count("*"))))
    )
