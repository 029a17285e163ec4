"""Upserts and incremental updates. Reusing an ``output_dir`` resumes from the previous run."""

from pyspark.sql import DataFrame, SparkSession

from reelmetrics.plans import upserts
from reelmetrics.queries.cleaning import CLEAN_MOVIES_SQL, CLEAN_RATINGS_SQL
from reelmetrics.queries.sql_parts import LATEST_EVENTS
from reelmetrics.sources.scratch import resolve_output_folder


def upsert_movie_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming movies into the catalog, replacing existing movies and inserting new ones."""
    return upserts.upsert_catalog(
        spark, data_dir, resolve_output_folder(spark, output_dir)
    )


UPSERT_MOVIE_CATALOG_SQL = f"""
WITH delivered AS (SELECT DISTINCT * FROM ({CLEAN_MOVIES_SQL}) WHERE movie_id IS NOT NULL)
SELECT *, 'kept' AS row_status FROM movies ANTI JOIN delivered USING (movie_id)
UNION ALL SELECT *, 'updated' FROM delivered SEMI JOIN movies USING (movie_id)
UNION ALL SELECT *, 'inserted' FROM delivered ANTI JOIN movies USING (movie_id)
"""


def upsert_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert rating events into the ratings table, keeping the latest per user and movie."""
    return upserts.upsert_ratings(
        spark, data_dir, resolve_output_folder(spark, output_dir)
    )


UPSERT_RATINGS_SQL = f"""
WITH winners AS (SELECT user_id, movie_id, rating FROM {LATEST_EVENTS})
SELECT *, 'kept' AS row_status FROM ratings ANTI JOIN winners USING (user_id, movie_id)
UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN ratings USING (user_id, movie_id)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN ratings USING (user_id, movie_id)
"""


def incremental_movie_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently merge incoming ratings into per-movie totals without rescanning old ratings."""
    return upserts.update_movie_stats(
        spark, data_dir, resolve_output_folder(spark, output_dir)
    )


INCREMENTAL_MOVIE_STATS_SQL = f"""
SELECT movie_id, count(*) AS rating_count, count(*) FILTER (is_new) AS new_count,
       avg(rating::DOUBLE) FILTER (NOT is_new) AS previous_mean, avg(rating::DOUBLE) AS mean_rating
FROM (SELECT *, false AS is_new FROM ratings UNION ALL SELECT *, true FROM ({CLEAN_RATINGS_SQL}))
WHERE movie_id IS NOT NULL GROUP BY movie_id
"""
