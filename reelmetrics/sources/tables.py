"""Schemas and I/O for Parquet tables. Each table is a file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from reelmetrics.sources import files

# IDs are read as 64-bit integers; Spark widens the 32-bit IDs written by the cleaning step.
SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating float",
    "movie_tags": "user_id bigint, movie_id bigint, tag string",
    "movies": "movie_id bigint, title string, genres string",
    "ratings_raw": "user_id string, movie_id string, rating string",
    "tags_raw": "user_id string, movie_id string, tag string",
    "movies_raw": "movie_id string, title string, genres string",
    "csv_lines": "line_id bigint, file_name string, line_text string",
    "rating_events": (
        "event_id bigint, user_id bigint, movie_id bigint, rating float, "
        "rated_at timestamp, received_at timestamp"
    ),
    "tag_events": (
        "event_id bigint, user_id bigint, movie_id bigint, tag string, "
        "tagged_at timestamp, received_at timestamp"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return files.join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its schema from ``SCHEMAS``, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def write_table(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Overwrite a Snappy-compressed Parquet table and read the result back."""
    path = table_path(data_dir, name)
    df.write.parquet(path, mode="overwrite", compression="snappy")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune and that needs no Python worker."""
    fields = StructType.fromDDL(schema)
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(1).select(*null_columns).filter(lit(False))
