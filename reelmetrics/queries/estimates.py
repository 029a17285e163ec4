"""Approximate audience sizes, percentiles and frequent tags."""

from pyspark.sql import DataFrame, SparkSession

from reelmetrics.operators import sketches
from reelmetrics.sources.scratch import resolve_output_folder
from reelmetrics.sources.tables import read_table, read_tables, write_table


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rated each genre."""
    return sketches.approx_genre_audience(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def approx_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily user sketches, and estimate daily, weekly and four-week active users."""
    daily_sketches_df = sketches.daily_user_sketches(
        read_table(spark, data_dir, "rating_events")
    )
    stored_df = write_table(
        daily_sketches_df,
        resolve_output_folder(spark, output_dir),
        "daily_user_sketches",
    )
    return sketches.active_users(stored_df)


def approx_activity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of rating counts per user and per movie, for tuning thresholds."""
    return sketches.approx_activity_percentiles(read_table(spark, data_dir, "ratings"))


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tags that account for at least 1% of all tag occurrences, using bounded memory."""
    return sketches.approx_frequent_tags(read_table(spark, data_dir, "movie_tags"))
