"""Batch queries for daily and weekly trends in rating events."""

from pyspark.sql import DataFrame, SparkSession

from reelmetrics.operators import trends
from reelmetrics.queries.sql_parts import MOVIE_STATS, VALID_EVENTS, round_sql
from reelmetrics.sources.tables import read_table, read_tables


def rater_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention, grouping users by the week of their first rating event."""
    return trends.rater_retention(read_table(spark, data_dir, "rating_events"))


RATER_RETENTION_SQL = f"""
WITH weeks AS (SELECT user_id, date_trunc('week', rating_day)::DATE AS week FROM {VALID_EVENTS}),
cohorts AS (
    SELECT user_id, min(week) AS first_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks GROUP BY user_id
)
SELECT first_week, ((week - first_week) // 7)::INTEGER AS weeks_later,
       count(DISTINCT user_id) AS user_count, user_count / any_value(cohort_size) AS retained_share
FROM weeks JOIN cohorts USING (user_id) GROUP BY first_week, weeks_later
"""


def rising_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies per day by surge in rating count over their historical baseline."""
    return trends.rising_movies(
        *read_tables(spark, data_dir, "rating_events", "ratings")
    )


RISING_MOVIES_SQL = f"""
WITH daily AS (
    SELECT rating_day, movie_id, count(*) AS rating_count, avg(rating::DOUBLE) AS mean_rating,
           sum(count(*)) OVER (PARTITION BY rating_day) AS day_count
    FROM {VALID_EVENTS} GROUP BY rating_day, movie_id
),
compared AS (
    SELECT daily.*, past.mean_rating AS stored_mean,
           day_count * coalesce(past.rating_count / (SELECT count(movie_id) FROM ratings), 0)
               AS expected
    FROM daily LEFT JOIN {MOVIE_STATS} AS past USING (movie_id)
),
scored AS (
    SELECT *, {round_sql("(rating_count - expected) / sqrt(expected + 1)", 6)} AS surge FROM compared
)
SELECT rating_day, (row_number() OVER steepest_first)::INTEGER AS movie_rank,
       movie_id, rating_count, surge, mean_rating, stored_mean
FROM scored WHERE surge > 0
WINDOW steepest_first AS (PARTITION BY rating_day ORDER BY surge DESC, movie_id)
QUALIFY movie_rank <= 10
"""
