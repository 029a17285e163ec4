"""Reports on the movie catalog and movie ratings."""

from pyspark.sql import DataFrame, SparkSession

from reelmetrics.operators import catalog, movies, profiles, ratings
from reelmetrics.plans.datasets import publish_dataset
from reelmetrics.queries.sql_parts import (
    GENRE_ROWS,
    DISTINCT_MOVIE_GENRES,
    RATINGS_WITH_IDS,
    MOVIE_STATS,
    TITLES,
    round_sql,
)
from reelmetrics.sources.scratch import resolve_output_folder
from reelmetrics.sources.tables import read_table, read_tables, write_table


def rating_distribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the count and percentage of each rating value."""
    report_df = ratings.rating_distribution(read_table(spark, data_dir, "ratings"))
    return publish_dataset(
        report_df, resolve_output_folder(spark, output_dir), "rating_distribution"
    )


RATING_DISTRIBUTION_SQL = f"""
SELECT rating, count(*) AS rating_count,
       {round_sql("count(*) / (SELECT count(*) FROM ratings) * 100")} AS pct
FROM ratings GROUP BY rating
"""


def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each catalog entry's genre list into one row per genre."""
    return catalog.movie_genres(read_table(spark, data_dir, "movies"))


MOVIE_GENRES_SQL = f"SELECT movie_id, genre FROM {GENRE_ROWS}"


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two most frequent genres, which the consistency reports compare."""
    return catalog.top_genres(read_table(spark, data_dir, "movies"))


TOP_GENRES_SQL = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, genre))::INTEGER AS genre_rank,
       genre, count(*) AS occurrences
FROM {GENRE_ROWS} GROUP BY genre QUALIFY genre_rank <= 2
"""


def genre_distribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each genre's movie count and percentage of the catalog."""
    report_df = catalog.genre_distribution(read_table(spark, data_dir, "movies"))
    return publish_dataset(
        report_df, resolve_output_folder(spark, output_dir), "genre_distribution"
    )


GENRE_DISTRIBUTION_SQL = f"""
SELECT genre, count(DISTINCT movie_id) AS movie_count,
       {round_sql("count(DISTINCT movie_id) / (SELECT count(*) FROM movies) * 100")} AS pct
FROM {GENRE_ROWS} GROUP BY genre
"""


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean rating per movie."""
    return movies.movie_rating_stats(read_table(spark, data_dir, "ratings"))


MOVIE_RATING_STATS_SQL = f"SELECT * FROM {MOVIE_STATS}"


def movies_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies with a high (at least 4) or low (at most 2) mean rating."""
    return movies.movies_by_score(movie_rating_stats(spark, data_dir))


MOVIES_BY_SCORE_SQL = f"""
SELECT movie_id, if(mean_rating >= 4, 'high', 'low') AS band
FROM {MOVIE_STATS} WHERE mean_rating >= 4 OR mean_rating <= 2
"""


def top_rated_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the 20 top-rated catalog entries among movies with at least 15 ratings."""
    movies_df = read_table(spark, data_dir, "movies")
    report_df = movies.top_rated_movies(movie_rating_stats(spark, data_dir), movies_df)
    return publish_dataset(
        report_df, resolve_output_folder(spark, output_dir), "top_rated_movies"
    )


TOP_RATED_MOVIES_SQL = f"""
SELECT movie_id, avg_rating, rating_count, title
FROM {MOVIE_STATS} JOIN movies USING (movie_id)
WHERE rating_count >= 15 ORDER BY avg_rating DESC, movie_id, title LIMIT 20
"""


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 top-rated movies per genre, among those with at least 15 ratings."""
    movies_df = read_table(spark, data_dir, "movies")
    return movies.top_movies_per_genre(movie_rating_stats(spark, data_dir), movies_df)


TOP_MOVIES_PER_GENRE_SQL = f"""
SELECT genre,
       (row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, movie_id))::INTEGER
           AS movie_rank,
       movie_id, avg_rating, rating_count
FROM {DISTINCT_MOVIE_GENRES} JOIN {MOVIE_STATS} USING (movie_id)
WHERE rating_count >= 15 QUALIFY movie_rank <= 20
"""


def weighted_movie_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated movies by Bayesian average, shrinking small samples toward the global mean."""
    return movies.weighted_movie_ranking(read_table(spark, data_dir, "ratings"))


WEIGHTED_MOVIE_RANKING_SQL = f"""
WITH known AS (SELECT movie_id, rating::DOUBLE AS rating FROM ratings WHERE movie_id IS NOT NULL),
scored AS (
    SELECT movie_id, count(*) AS rating_count,
           {round_sql("(sum(rating) + 15 * (SELECT avg(rating) FROM known)) / (count(*) + 15)", 6)}
               AS weighted_rating
    FROM known GROUP BY movie_id
)
SELECT *, row_number() OVER (ORDER BY weighted_rating DESC, movie_id) AS movie_rank FROM scored
"""


def genre_decade_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by genre and release decade, with subtotals that avoid double counting."""
    return movies.genre_decade_ratings(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


GENRE_DECADE_RATINGS_SQL = f"""
WITH described AS (
    SELECT movie_id, genre, release_year // 10 * 10 AS release_decade
    FROM {DISTINCT_MOVIE_GENRES} JOIN {TITLES} USING (movie_id)
),
members AS (
    SELECT 'genre_decade' AS grain, * FROM described
    UNION SELECT 'genre', movie_id, genre, NULL FROM described
    UNION SELECT 'decade', movie_id, NULL, release_decade FROM described
    UNION SELECT 'all', movie_id, NULL, NULL FROM described
)
SELECT grain, genre, release_decade, count(DISTINCT movie_id) AS movie_count,
       count(*) AS rating_count, avg(rating::DOUBLE) AS mean_rating
FROM members JOIN ratings USING (movie_id) GROUP BY ALL
"""


def movie_rating_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating quartiles, standard deviation, and high and low rating shares per movie."""
    return movies.movie_rating_spread(read_table(spark, data_dir, "ratings"))


MOVIE_RATING_SPREAD_SQL = """
SELECT movie_id, count(*) AS rating_count,
       quantile_cont(rating::DOUBLE, 0.25) AS lower_quartile,
       quantile_cont(rating::DOUBLE, 0.5) AS median_rating,
       quantile_cont(rating::DOUBLE, 0.75) AS upper_quartile,
       stddev_samp(rating::DOUBLE) AS rating_stddev,
       avg((rating >= 4)::INTEGER) AS high_share, avg((rating <= 2)::INTEGER) AS low_share
FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id HAVING count(*) >= 15
"""


def rating_campaign_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies with a high share of single-movie raters, and the mean rating excluding them."""
    return movies.rating_campaign_movies(read_table(spark, data_dir, "ratings"))


RATING_CAMPAIGN_MOVIES_SQL = f"""
WITH accounts AS (
    SELECT user_id, count(DISTINCT movie_id) = 1 AS one_movie FROM {RATINGS_WITH_IDS} GROUP BY ALL
)
SELECT movie_id, count(DISTINCT user_id) AS rater_count,
       count(DISTINCT user_id) FILTER (one_movie) AS one_movie_raters,
       avg(rating::DOUBLE) FILTER (one_movie) AS one_movie_mean,
       avg(rating::DOUBLE) FILTER (NOT one_movie) AS other_mean
FROM {RATINGS_WITH_IDS} JOIN accounts USING (user_id)
GROUP BY movie_id HAVING rater_count >= 15 AND one_movie_raters * 5 >= rater_count
"""


def movie_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a serving table with each movie's catalog attributes, rating statistics and top tag."""
    profiles_df = profiles.movie_profiles(
        *read_tables(spark, data_dir, "movies", "ratings", "movie_tags")
    )
    return write_table(
        profiles_df, resolve_output_folder(spark, output_dir), "movie_profiles"
    )


MOVIE_PROFILES_SQL = f"""
WITH genre_lists AS (
    SELECT movie_id, string_agg(genre, '|' ORDER BY genre) AS genres FROM {DISTINCT_MOVIE_GENRES} GROUP BY ALL
),
audiences AS (
    SELECT movie_id, count(*) AS rating_count, count(DISTINCT user_id) AS rater_count,
           avg(rating::DOUBLE) AS mean_rating
    FROM ratings GROUP BY ALL
),
tagging AS (
    SELECT movie_id, count(*) AS tag_count, first(tag ORDER BY uses DESC, tag) AS top_tag
    FROM (SELECT movie_id, tag, count(*) AS uses FROM movie_tags WHERE tag <> '' GROUP BY ALL)
    GROUP BY ALL
)
SELECT movie_id, title, release_year, coalesce(genres, '') AS genres,
       coalesce(rating_count, 0) AS rating_count, coalesce(rater_count, 0) AS rater_count,
       mean_rating, coalesce(tag_count, 0) AS tag_count, top_tag
FROM {TITLES} LEFT JOIN genre_lists USING (movie_id)
LEFT JOIN audiences USING (movie_id) LEFT JOIN tagging USING (movie_id)
"""
