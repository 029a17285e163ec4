"""Exports for consumers outside Spark, as CSV with a header or as JSON Lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

EXPORT_DECIMALS = 2

# Use RFC 4180 quoting for spreadsheet compatibility, and disable trimming so text round-trips.
_CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def publish_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with UTF-8 CSV files and read the result back.

    Empty strings are read back as nulls. Values must not contain line breaks, so that the files
    remain splittable.
    """
    df.write.csv(path, mode="overwrite", **_CSV_FORMAT)
    return read_published_csv(df.sparkSession, path, df.schema)


def read_published_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a CSV folder with an explicit schema, so numeric strings are not inferred as numbers."""
    return spark.read.csv(path, schema=schema, mode="FAILFAST", **_CSV_FORMAT)


def publish_json(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with UTF-8 JSON Lines files and read the result back.

    Floating-point values are rounded half up to two decimals, and null fields are included.
    """
    records = df.select(
        *(_format_export_column(name, dtype).alias(name) for name, dtype in df.dtypes)
    )
    records.write.json(path, mode="overwrite", ignoreNullFields=False)
    return df.sparkSession.read.json(path, schema=records.schema, mode="FAILFAST")


def _format_export_column(name: str, dtype: str) -> Column:
    if dtype == "double":
        return F.round(name, EXPORT_DECIMALS)
    if dtype == "float":
        # Cast via string so that 1.005 is not widened to 1.00499999523 before rounding.
        return F.round(col(name).cast("string").cast("double"), EXPORT_DECIMALS)
    return col(name)
