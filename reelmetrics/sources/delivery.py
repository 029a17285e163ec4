"""Readers for supplier deliveries: headerless ``ratings.csv``, ``tags.csv`` and ``movies.csv``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    when,
)
from pyspark.sql.types import StructType

from reelmetrics.session import run_concurrently
from reelmetrics.sources import files
from reelmetrics.sources.tables import SCHEMAS, read_table

FILE_NAMES = ("ratings", "tags", "movies")

# Possessive quantifiers prevent a stack overflow on very long fields.
_QUOTED = r'"(?:[^"\\]++|\\.)*+"'
_FIELD = rf"({_QUOTED}(?=,|\z)|[^,]*+)"
_BYTE_ORDER_MARK = "\ufeff"

# Maps each input file name to its raw DataFrame of string columns.
Delivery = dict[str, DataFrame]


def csv_path(delivery_dir: str, name: str) -> str:
    """Return the path of the named CSV input, which may be a file or a folder of part files."""
    return files.join_path(delivery_dir, f"{name}.csv")


def read_raw_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a headerless CSV file or folder without casting or validation.

    Header lines are treated as data, extra fields are dropped, and missing or empty fields are
    null. Backslash is the escape character inside quotes. Lines are skipped only if they consist
    entirely of spaces and control characters.

    Spark's CSV reader parses every field and fails when a line exceeds ``maxColumns``. This reader
    extracts only the fields in the schema, so it accepts any number of columns.
    """
    names = StructType.fromDDL(schema).names
    line = col("value")
    pattern = rf"(?s)\A{_FIELD}" + f"(?:,{_FIELD})?" * (len(names) - 1)
    parsed_fields = [
        _unquote(regexp_extract(line, pattern, i + 1)) for i in range(len(names))
    ]
    split_fields = split(line, ",", len(names) + 1)
    fields = when(line.contains('"'), array(*parsed_fields)).otherwise(split_fields)
    return (
        spark.read.text(path)
        .filter(line.rlike(r"[^\x00-\x20]"))
        .select(fields.alias("fields"))
        .select(
            *(nullif(get("fields", i), lit("")).alias(n) for i, n in enumerate(names))
        )
    )


def read_csv_delivery(spark: SparkSession, delivery_dir: str) -> Delivery:
    """Read a delivery's three CSV files, each as three string columns."""
    return {
        name: read_raw_csv(spark, csv_path(delivery_dir, name), SCHEMAS[f"{name}_raw"])
        for name in FILE_NAMES
    }


def read_split_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    """Read a delivery that is already split into columns from the three ``*_raw`` tables."""
    return {name: read_table(spark, data_dir, f"{name}_raw") for name in FILE_NAMES}


def unpack_lines(spark: SparkSession, lines_path: str, delivery_dir: str) -> None:
    """Split a Parquet table of raw text lines into the delivery's three CSV inputs."""
    lines = spark.read.schema(SCHEMAS["csv_lines"]).parquet(lines_path)
    # Readers strip a byte order mark at the start of a file. Prepend a blank line to preserve it.
    line = col("line_text")
    padded = when(line.startswith(_BYTE_ORDER_MARK), concat(lit("\n"), line)).otherwise(
        line
    )

    def write_csv(name: str) -> None:
        file_lines = lines.filter(col("file_name") == name).select(padded)
        file_lines.write.mode("overwrite").text(csv_path(delivery_dir, name))

    run_concurrently(spark, write_csv, FILE_NAMES)


def _unquote(field: Column) -> Column:
    """Remove the enclosing quotes from a quoted field and unescape quotes and backslashes."""
    unquoted = regexp_replace(field, r'\A"|\\(["\\])|"\z', "$1")
    return when(field.startswith('"'), unquoted).otherwise(field)
