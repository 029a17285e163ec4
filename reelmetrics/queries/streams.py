"""Streaming jobs that process all available input and then stop.

Reuse the same ``output_dir`` to resume and process newly arrived files. ``options`` are defined
by :class:`~reelmetrics.streaming.job.StreamOptions`; set ``interval`` to keep a job
running.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmetrics.queries.cleaning import CLEAN_RATINGS_SQL, TIDY_TAG
from reelmetrics.queries.movies import RATING_DISTRIBUTION_SQL, TOP_RATED_MOVIES_SQL
from reelmetrics.queries.sql_parts import (
    DISTINCT_MOVIE_GENRES,
    LATEST_EVENTS,
    VALID_EVENTS,
)
from reelmetrics.queries.tags import TAG_RATING_PREFERENCE_SQL
from reelmetrics.sources.scratch import resolve_output_folder
from reelmetrics.streaming.landing import CleanRatings, RatingArchive
from reelmetrics.streaming.scoreboards import (
    CurrentMovieRatings,
    DailyGenreRatings,
    RatingDistribution,
    TopRatedMovies,
    TrendingMovies,
)
from reelmetrics.streaming.sessions import RatingSessions
from reelmetrics.streaming.tags import TagRatingPreference, TagsWithRatings


def stream_clean_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Clean raw rating files as they arrive, and append them to the cleaned table exactly once."""
    return CleanRatings(
        spark, data_dir, resolve_output_folder(spark, output_dir), **options
    ).run()


STREAM_CLEAN_RATINGS_SQL = CLEAN_RATINGS_SQL


def stream_rating_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Archive deduplicated valid rating events, partitioned by day, and quarantine invalid ones."""
    return RatingArchive(
        spark, data_dir, resolve_output_folder(spark, output_dir), **options
    ).run()


STREAM_RATING_ARCHIVE_SQL = f"""
SELECT event_id, user_id, movie_id, rating, rating_day,
       epoch_us(received_at) - epoch_us(rated_at) > 3600 * 1000000::BIGINT AS is_late
FROM {VALID_EVENTS}
"""


def stream_rating_distribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Update the distribution of rating values as events arrive."""
    return RatingDistribution(
        spark, data_dir, resolve_output_folder(spark, output_dir), **options
    ).run()


STREAM_RATING_DISTRIBUTION_SQL = (
    f"WITH ratings AS {VALID_EVENTS} {RATING_DISTRIBUTION_SQL}"
)


def stream_top_rated_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Maintain the 20 top-rated movies across stored and streamed ratings."""
    return TopRatedMovies(
        spark, data_dir, resolve_output_folder(spark, output_dir), **options
    ).run()


STREAM_TOP_RATED_MOVIES_SQL = f"""
WITH together AS (
    SELECT movie_id, rating FROM ratings UNION ALL SELECT movie_id, rating FROM {VALID_EVENTS}
)
SELECT * FROM (WITH ratings AS (SELECT * FROM together) {TOP_RATED_MOVIES_SQL})
"""


def stream_current_movie_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Maintain each movie's mean over the latest rating per user, so corrections take effect."""
    return CurrentMovieRatings(
        spark, data_dir, resolve_output_folder(spark, output_dir), **options
    ).run()


STREAM_CURRENT_MOVIE_RATINGS_SQL = f"""
WITH all_events AS (SELECT movie_id, count(*) AS events FROM {VALID_EVENTS} GROUP BY ALL)
SELECT movie_id, count(*) AS rater_count, avg(rating::DOUBLE) AS mean_rating,
       events - count(*) AS replaced_count
FROM {LATEST_EVENTS} JOIN all_events USING (movie_id) GROUP BY movie_id, events
"""


def stream_daily_genre_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Maintain the rating count and mean per genre and day, updating past days for late events."""
    return DailyGenreRatings(
        spark, data_dir, resolve_output_folder(spark, output_dir), **options
    ).run()


STREAM_DAILY_GENRE_RATINGS_SQL = f"""
SELECT rating_day, genre, count(*) AS rating_count, avg(rating::DOUBLE) AS mean_rating
FROM {VALID_EVENTS} JOIN {DISTINCT_MOVIE_GENRES} USING (movie_id) GROUP BY ALL
"""


def stream_trending_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Maintain each day's top ten movies by rating count over a trailing seven-day window."""
    return TrendingMovies(
        spark, data_dir, resolve_output_folder(spark, output_dir), **options
    ).run()


STREAM_TRENDING_MOVIES_SQL = f"""
WITH windowed AS (
    SELECT *, rating_day + unnest([0, 1, 2, 3, 4, 5, 6]) AS last_day FROM {VALID_EVENTS}
)
SELECT last_day,
       (row_number() OVER (PARTITION BY last_day ORDER BY count(*) DESC, movie_id))::INTEGER
           AS movie_rank,
       movie_id, count(*) AS rating_count, avg(rating::DOUBLE) AS mean_rating
FROM windowed GROUP BY last_day, movie_id QUALIFY movie_rank <= 10
"""


def stream_rating_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Sessionize each user's rating events, splitting on gaps longer than 30 minutes."""
    return RatingSessions(
        spark, data_dir, resolve_output_folder(spark, output_dir), **options
    ).run()


STREAM_RATING_SESSIONS_SQL = f"""
WITH gaps AS (
    SELECT *, epoch_us(rated_at)
              - epoch_us(lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at)) AS gap
    FROM {VALID_EVENTS}
),
visits AS (
    SELECT *, count(*) FILTER (gap > 1800 * 1000000)
                  OVER (PARTITION BY user_id ORDER BY rated_at) AS visit
    FROM gaps
)
SELECT user_id, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at,
       count(*) AS rating_count, count(DISTINCT movie_id) AS movie_count,
       avg(rating::DOUBLE) AS mean_rating
FROM visits GROUP BY user_id, visit
"""


def stream_tag_rating_preference(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Clean tag events, combine them with the stored tags, and maintain the mean rating per tag."""
    return TagRatingPreference(
        spark, data_dir, resolve_output_folder(spark, output_dir), **options
    ).run()


STREAM_TAG_RATING_PREFERENCE_SQL = f"""
WITH together AS (
    SELECT movie_id, tag FROM movie_tags
    UNION ALL SELECT movie_id, {TIDY_TAG} FROM tag_events WHERE user_id IS NOT NULL
)
SELECT tag, avg_rating, movie_count
FROM (WITH movie_tags AS (SELECT * FROM together) {TAG_RATING_PREFERENCE_SQL})
"""


def stream_tags_with_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Left join tag events to rating events for the same user and movie within one hour."""
    return TagsWithRatings(
        spark, data_dir, resolve_output_folder(spark, output_dir), **options
    ).run()


STREAM_TAGS_WITH_RATINGS_SQL = f"""
SELECT t.event_id AS tag_event_id, r.event_id AS rating_event_id, t.user_id, t.movie_id, tag, rating
FROM (SELECT DISTINCT * FROM tag_events) AS t
LEFT JOIN {VALID_EVENTS} AS r
  ON r.user_id = t.user_id AND r.movie_id = t.movie_id
 AND abs(epoch_us(rated_at) - epoch_us(tagged_at)) <= 3600 * 1000000::BIGINT
WHERE t.user_id IS NOT NULL AND t.movie_id IS NOT NULL AND tagged_at IS NOT NULL
"""
