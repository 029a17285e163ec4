"""Base aggregations of the ratings table, used by most analyses."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide

from reelmetrics.functions.scores import HIGH_SCORE, percent
from reelmetrics.operators.relational import filter_not_null, total
from reelmetrics.operators.skew import Spread, estimate_num_partitions

# Approximate number of rows hashed per rating once it is joined to its movie's genres.
_ROWS_PER_RATING = 3


def drop_null_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``user_id`` or ``movie_id``."""
    return filter_not_null(df, "user_id", "movie_id")


def repartition_by_pair(ratings: DataFrame, passes: int = 1) -> DataFrame:
    """Drop rows with null ids and repartition by user and movie into partitions of bounded size.

    Few pairs are duplicated, so map-side aggregation would hash the whole scan for no benefit.
    ``passes`` is the number of hash tables each row will go through.
    """
    return drop_null_ids(ratings).repartition(
        estimate_num_partitions(ratings, passes), "user_id", "movie_id"
    )


def rating_totals(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Return ``rating_count`` and ``rating_sum`` per group. Unlike means, these are additive."""
    return ratings.groupBy(*keys).agg(
        count("*").alias("rating_count"), F.sum("rating").alias("rating_sum")
    )


def rating_total_aggs() -> list[Column]:
    """Return the aggregates that roll up :func:`rating_totals` to a coarser grain."""
    return [
        F.sum("rating_count").alias("rating_count"),
        F.sum("rating_sum").alias("rating_sum"),
    ]


def mean_rating() -> Column:
    """Return the mean rating for a row of :func:`rating_totals`."""
    return try_divide("rating_sum", "rating_count").alias("mean_rating")


def pair_ratings(ratings: DataFrame) -> DataFrame:
    """Return one ``rating`` per user and movie, averaging repeated ratings."""
    return (
        repartition_by_pair(ratings)
        .groupBy("user_id", "movie_id")
        .agg(avg("rating").alias("rating"))
    )


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``user_id, movie_id`` pairs that have a rating."""
    return repartition_by_pair(ratings).select("user_id", "movie_id").distinct()


def liked_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``user_id, movie_id`` pairs that have at least one high rating."""
    return rated_pairs(ratings.filter(col("rating") >= HIGH_SCORE))


def aggregate_per_user(
    ratings: DataFrame,
    selected_ratings: DataFrame,
    movie_attributes: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Join ``selected_ratings`` to ``movie_attributes`` and apply ``aggregate_fn``.

    ``ratings`` is the source table of ``selected_ratings``. Every grouping in ``aggregate_fn`` must
    include the user. Rows are repartitioned by user into partitions of bounded size, except for hot
    users, whose rows are processed separately using partial aggregation.
    """
    by_user, by_movie = Spread.each(ratings, "user_id", "movie_id")
    regular_ratings = by_movie.join(
        selected_ratings.filter(~by_user.is_hot()),
        movie_attributes,
        tasks=estimate_num_partitions(ratings),
    )
    aggregated = aggregate_fn(
        regular_ratings.repartition(
            estimate_num_partitions(ratings, _ROWS_PER_RATING), "user_id"
        )
    )
    if not by_user.hot_hashes:
        return aggregated
    return aggregated.union(
        aggregate_fn(
            by_movie.join(selected_ratings.filter(by_user.is_hot()), movie_attributes)
        )
    )


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Count the occurrences of each rating value."""
    return ratings.groupBy("rating").agg(count("*").alias("rating_count"))


def with_rating_shares(counts: DataFrame) -> DataFrame:
    """Add ``pct``, the percentage of all ratings, to each row of :func:`rating_counts`."""
    total_count = total(counts, F.sum("rating_count"))
    return counts.withColumn("pct", percent(col("rating_count"), total_count))


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Compute the count and percentage of each rating value in a single scan."""
    return with_rating_shares(rating_counts(ratings))
