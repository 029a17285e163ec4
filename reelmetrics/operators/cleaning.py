"""Validate and cast raw all-string rows, and report on the rows that are rejected.

Cleaning, auditing and quarantining all use :func:`rejection_reason`, so their row counts always
reconcile. Rows are not deduplicated, and an unparseable id becomes null without the row being
dropped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from reelmetrics.functions.parsing import is_blank, is_plain_number, parse_int_lenient
from reelmetrics.functions.scores import MAX_RATING
from reelmetrics.functions.text import sanitize_genres, sanitize_tag
from reelmetrics.operators.relational import union_all
from reelmetrics.sources.delivery import Delivery

REQUIRED_FIELDS = {
    "ratings": ("user_id", "movie_id", "rating"),
    "tags": ("user_id", "movie_id"),
    "movies": ("movie_id", "title"),
}
_ID_FIELDS = ("user_id", "movie_id")
# Nearly all ids match this pattern and are unchanged by parsing, so the audit can skip them.
_SURELY_UNCHANGED_ID = r"\A[1-9][0-9]{0,8}\z"


def rejection_reason(file_name: str) -> Column:
    """Return the first validation failure for a raw row of the given file, or null if valid."""
    checks = [
        when(is_blank(field), f"missing_{field}")
        for field in REQUIRED_FIELDS[file_name]
    ]
    if file_name == "ratings":
        checks += [
            when(~is_plain_number("rating"), "malformed_rating"),
            when(col("rating").try_cast("float") > MAX_RATING, "rating_out_of_range"),
        ]
    return coalesce(*checks)


def clean_ratings(raw: DataFrame) -> DataFrame:
    """Return complete ``user_id, movie_id, rating`` rows with a rating from 0 to 5."""
    return _filter_valid_rows(raw, "ratings").withColumn(
        "rating", col("rating").try_cast("float")
    )


def clean_tags(raw: DataFrame) -> DataFrame:
    """Return ``user_id, movie_id, tag`` rows that have both ids, with sanitized tag text."""
    return _filter_valid_rows(raw, "tags").withColumn("tag", sanitize_tag("tag"))


def clean_movies(raw: DataFrame) -> DataFrame:
    """Return ``movie_id, title, genres`` rows that have an id and title, with sanitized genres."""
    return _filter_valid_rows(raw, "movies").withColumn(
        "genres", sanitize_genres("genres")
    )


def stack_delivery_fields(delivery: Delivery) -> DataFrame:
    """Union all rows of a delivery as ``file_name, field_1, field_2, field_3``."""
    return union_all(
        raw.select(lit(name).alias("file_name"), *_numbered_fields(raw))
        for name, raw in delivery.items()
    )


def rejected_rows(delivery: Delivery) -> DataFrame:
    """Return the raw rows that cleaning drops, unchanged, with their rejection reason."""
    return union_all(
        raw.select(
            lit(name).alias("table_name"),
            *_numbered_fields(raw),
            rejection_reason(name).alias("reason"),
        )
        for name, raw in delivery.items()
    ).filter(col("reason").isNotNull())


def cleaning_audit(delivery: Delivery) -> DataFrame:
    """Count each file's raw rows, rows missing a required field, invalid ratings and clean rows."""
    is_missing = col("reason").startswith("missing_")
    return union_all(
        raw.select(rejection_reason(name).alias("reason")).agg(
            lit(name).alias("table_name"),
            count("*").alias("raw_rows"),
            count_if(is_missing).alias("missing_field_rows"),
            count_if(~is_missing).alias("bad_rating_rows"),
            count_if(isnull("reason")).alias("clean_rows"),
        )
        for name, raw in delivery.items()
    )


def audit_field_completeness(delivery: Delivery) -> DataFrame:
    """Count populated and blank values per file and field.

    Cleaning rejects a row if a blank field ``is_required``; other blanks get a placeholder.
    """

    def build_field_stats(name: str, field: str) -> Column:
        return struct(
            lit(name).alias("table_name"),
            lit(field).alias("field_name"),
            lit(field in REQUIRED_FIELDS[name]).alias("is_required"),
            count_if(~is_blank(field)).alias("filled_rows"),
            count_if(is_blank(field)).alias("blank_rows"),
        )

    return union_all(
        raw.agg(
            array(*(build_field_stats(name, field) for field in raw.columns)).alias(
                "fields"
            )
        )
        for name, raw in delivery.items()
    ).select(inline("fields"))


def id_parsing_audit(delivery: Delivery) -> DataFrame:
    """Return raw ids that cleaning changes or cannot parse, with their parsed value and count."""
    raw_ids = union_all(
        raw.select(explode(array(*_id_fields(raw))).alias("raw_id"))
        for raw in delivery.values()
    )
    return (
        raw_ids.filter(~is_blank("raw_id") & ~col("raw_id").rlike(_SURELY_UNCHANGED_ID))
        .groupBy("raw_id")
        .agg(count("*").alias("occurrences"))
        .select("raw_id", parse_int_lenient("raw_id").alias("parsed_id"), "occurrences")
        .filter(~col("parsed_id").cast("string").eqNullSafe(col("raw_id")))
    )


def _filter_valid_rows(raw: DataFrame, file_name: str) -> DataFrame:
    parsed_ids = {field: parse_int_lenient(field) for field in _id_fields(raw)}
    return raw.filter(rejection_reason(file_name).isNull()).withColumns(parsed_ids)


def _id_fields(raw: DataFrame) -> list[str]:
    return [field for field in raw.columns if field in _ID_FIELDS]


def _numbered_fields(raw: DataFrame) -> list[Column]:
    return [
        col(field).alias(f"field_{index}") for index, field in enumerate(raw.columns, 1)
    ]
