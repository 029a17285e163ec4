"""Movie rating statistics and rankings. ``stats`` is the output of :func:`movie_rating_stats`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    col,
    desc,
    explode,
    floor,
    grouping,
    lit,
    size,
    sqrt,
    try_divide,
    when,
)

from reelmetrics.functions.scores import HIGH_SCORE, LOW_SCORE, score_band
from reelmetrics.operators.catalog import catalog_entries, genre_mentions
from reelmetrics.operators.ratings import (
    drop_null_ids,
    mean_rating,
    rating_totals,
    rating_total_aggs,
)
from reelmetrics.operators.relational import (
    filter_not_null,
    with_row_number,
    top_per_group,
    total,
)
from reelmetrics.operators.skew import salted_join

# Minimum number of ratings for a movie's mean to be considered reliable.
MIN_RATINGS = 15


def movie_totals(ratings: DataFrame) -> DataFrame:
    """Return ``rating_count`` and ``rating_sum`` for each non-null movie id."""
    return rating_totals(filter_not_null(ratings, "movie_id"), "movie_id")


def stats_from_totals(totals: DataFrame, with_sum: bool = False) -> DataFrame:
    """Derive :func:`movie_rating_stats` from the output of :func:`movie_totals`."""
    total_columns = ["rating_count", "rating_sum"] if with_sum else ["rating_count"]
    return totals.select("movie_id", *total_columns, mean_rating()).withColumn(
        "avg_rating", F.round("mean_rating", 2)
    )


def movie_rating_stats(ratings: DataFrame, with_sum: bool = False) -> DataFrame:
    """Return ``rating_count, mean_rating`` and rounded ``avg_rating`` per movie id, including null.

    ``with_sum`` also keeps ``rating_sum``, which allows incremental updates.
    """
    return stats_from_totals(rating_totals(ratings, "movie_id"), with_sum)


def movies_by_score(stats: DataFrame) -> DataFrame:
    """Return the movies whose unrounded mean falls in the ``high`` or ``low`` band."""
    return filter_not_null(
        stats.select("movie_id", score_band("mean_rating").alias("band")), "band"
    )


def top_rated_movies(
    stats: DataFrame, movies: DataFrame, count: int = 20, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return the top-rated listings. Duplicate listings are kept; unlisted movies are excluded."""
    return (
        salted_join(
            movies.select("movie_id", "title"),
            _filter_by_min_ratings(stats, min_ratings),
            "movie_id",
        )
        .select("movie_id", "avg_rating", "rating_count", "title")
        .orderBy(desc("avg_rating"), "movie_id", "title")
        .limit(count)
    )


def top_movies_per_genre(
    stats: DataFrame, movies: DataFrame, count: int = 20, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return the top-rated movies in each genre, breaking ties by the lowest movie id."""
    candidates = genre_mentions(movies).join(
        _filter_by_min_ratings(stats, min_ratings), "movie_id"
    )
    order = [desc("avg_rating"), "movie_id"]
    return top_per_group(candidates, "genre", order, count, "movie_rank").select(
        "genre", "movie_rank", "movie_id", "avg_rating", "rating_count"
    )


def weighted_movie_ranking(
    ratings: DataFrame, prior_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Rank all movies by Bayesian average, adding ``prior_ratings`` ratings at the overall mean."""
    totals = movie_totals(ratings)
    overall_mean = total(totals, F.sum("rating_sum") / F.sum("rating_count"))
    weighted_rating = (col("rating_sum") + prior_ratings * overall_mean) / (
        col("rating_count") + prior_ratings
    )
    scored = totals.withColumn("weighted_rating", F.round(weighted_rating, 6)).drop(
        "rating_sum"
    )
    return with_row_number(
        scored.orderBy(desc("weighted_rating"), "movie_id"), "movie_rank"
    )


def genre_decade_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Aggregate ratings by genre and release decade, with subtotals for each and a grand total.

    A cube over the exploded genres would count a movie once per genre in cross-genre subtotals.
    Instead, each movie gets an extra row with a null genre, and only those rows feed the subtotals.
    """
    genre = col("genre")
    decade = col("release_decade")
    movie_genres = (
        catalog_entries(movies)
        .filter(size("genres") > 0)
        .join(movie_totals(ratings), "movie_id")
        .withColumn("release_decade", col("release_year") - col("release_year") % 10)
        .withColumn("genre", explode(array_append("genres", lit(None).cast("string"))))
    )
    grouped_by_decade = grouping("release_decade") == 0
    grain = (
        when(genre.isNotNull() & grouped_by_decade, "genre_decade")
        .when(genre.isNotNull(), "genre")
        .when(grouped_by_decade, "decade")
        .otherwise("all")
    )
    return (
        movie_genres.groupingSets([[genre, decade], [genre]], genre, decade)
        .agg(
            grain.alias("grain"),
            F.count("*").alias("movie_count"),
            *rating_total_aggs()
        )
        .select(
            "grain",
            "genre",
            "release_decade",
            "movie_count",
            "rating_count",
            mean_rating(),
        )
    )


def movie_rating_spread(
    ratings: DataFrame, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Compute exact quartiles, sample standard deviation and high/low rating shares per movie.

    All metrics come from a histogram with one row per movie and rating value, so heavily rated
    movies cause almost no skew when the rows are shuffled by movie.
    """
    rating = col("rating").cast("double")
    votes = col("votes")
    count = col("rating_count")
    cumulative_window = Window.partitionBy("movie_id").orderBy("rating")
    movie_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = (
        filter_not_null(ratings, "movie_id")
        .groupBy("movie_id", "rating")
        .agg(F.count("*").alias("votes"))
        .withColumns(
            {
                "votes_up_to": F.sum(votes).over(cumulative_window),
                "rating_count": F.sum(votes).over(movie_window),
                "rating_sum": F.sum(votes * rating).over(movie_window),
            }
        )
        .filter(count >= min_ratings)
    )
    sum_of_squares = F.sum(votes * (rating - col("rating_sum") / count) ** 2)
    return histogram.groupBy("movie_id", "rating_count").agg(
        _quantile(0.25).alias("lower_quartile"),
        _quantile(0.5).alias("median_rating"),
        _quantile(0.75).alias("upper_quartile"),
        sqrt(try_divide(sum_of_squares, count - 1)).alias("rating_stddev"),
        (F.sum(when(rating >= HIGH_SCORE, votes).otherwise(0)) / count).alias(
            "high_share"
        ),
        (F.sum(when(rating <= LOW_SCORE, votes).otherwise(0)) / count).alias(
            "low_share"
        ),
    )


def rating_campaign_movies(
    ratings: DataFrame, min_raters: int = MIN_RATINGS, min_share: float = 0.2
) -> DataFrame:
    """Find movies where at least ``min_share`` of the raters rated no other movie.

    Reports separate means for single-movie users and all other raters. Single-movie users are those
    whose min and max movie id are equal, so the raw ratings are only aggregated, never joined.
    """
    valid_ratings = drop_null_ids(ratings)
    single_movie_totals = (
        valid_ratings.groupBy("user_id")
        .agg(
            F.min("movie_id").alias("movie_id"),
            F.max("movie_id").alias("last_movie_id"),
            F.count("*").alias("given"),
            F.sum("rating").alias("stars"),
        )
        .filter(col("movie_id") == col("last_movie_id"))
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("one_movie_raters"),
            F.sum("given").alias("given"),
            F.sum("stars").alias("stars"),
        )
    )
    all_rater_totals = (
        rating_totals(valid_ratings, "movie_id", "user_id")
        .groupBy("movie_id")
        .agg(F.count("*").alias("rater_count"), *rating_total_aggs())
        .filter(col("rater_count") >= min_raters)
    )
    single_movie_sum = col("stars")
    single_movie_count = col("given")
    other_mean = try_divide(
        col("rating_sum") - single_movie_sum, col("rating_count") - single_movie_count
    )
    return (
        all_rater_totals.join(single_movie_totals, "movie_id")
        .filter(col("one_movie_raters") / col("rater_count") >= min_share)
        .select(
            "movie_id",
            "rater_count",
            "one_movie_raters",
            (single_movie_sum / single_movie_count).alias("one_movie_mean"),
            other_mean.alias("other_mean"),
        )
    )


def _filter_by_min_ratings(stats: DataFrame, min_ratings: int) -> DataFrame:
    return stats.filter(col("rating_count") >= min_ratings)


def _quantile(probability: float) -> Column:
    """Return an aggregate for the linearly interpolated rating quantile at ``probability``."""

    def rating_at(index: Column) -> Column:
        return F.min(when(col("votes_up_to") > index, col("rating").cast("double")))

    position = (col("rating_count") - 1) * probability
    lower = rating_at(floor(position))
    upper = rating_at(ceil(position))
    return lower + (upper - lower) * (position - floor(position))
