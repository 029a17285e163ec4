"""Stage one: clean the three delivered CSV files and write them as Parquet tables."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if, isnull, lit

from reelmetrics.operators.cleaning import clean_movies, clean_ratings, clean_tags
from reelmetrics.operators.relational import union_all
from reelmetrics.session import run_concurrently
from reelmetrics.sources.delivery import read_csv_delivery
from reelmetrics.sources.tables import write_table

logger = logging.getLogger(__name__)

# Maps each source file to its cleaning function and target table.
_CLEANING_STEPS = {
    "ratings": (clean_ratings, "ratings"),
    "tags": (clean_tags, "movie_tags"),
    "movies": (clean_movies, "movies"),
}


def preprocess(spark: SparkSession, delivery_dir: str, tables_dir: str) -> DataFrame:
    """Clean a CSV delivery and write the ``ratings``, ``movie_tags`` and ``movies`` tables.

    Each file is parsed once, with row counts observed in the same pass. Returns per-file counts of
    raw rows, written rows, written rows with a missing or unparseable id, and distinct movies.
    """
    delivery = read_csv_delivery(spark, delivery_dir)

    def clean_and_write(file_name: str) -> DataFrame:
        clean_fn, table_name = _CLEANING_STEPS[file_name]
        raw_obs, clean_obs = Observation(), Observation()
        row_count = count("*").alias("rows")
        cleaned = clean_fn(delivery[file_name].observe(raw_obs, row_count))
        written = write_table(
            cleaned.observe(clean_obs, row_count), tables_dir, table_name
        )
        logger.info(
            "%s: %d raw rows, %d clean rows",
            file_name,
            raw_obs.get["rows"],
            clean_obs.get["rows"],
        )
        return _summary(file_name, raw_obs.get["rows"], written)

    return union_all(run_concurrently(spark, clean_and_write, delivery))


def _summary(file_name: str, raw_row_count: int, df: DataFrame) -> DataFrame:
    has_null_id = isnull("movie_id")
    if "user_id" in df.columns:
        has_null_id |= isnull("user_id")
    return df.agg(
        lit(file_name).alias("table_name"),
        lit(raw_row_count).cast("long").alias("raw_rows"),
        count("*").alias("clean_rows"),
        count_if(has_null_id).alias("null_id_rows"),
        count_distinct("movie_id").alias("movie_count"),
    )
