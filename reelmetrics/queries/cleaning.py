"""Queries that read and clean a raw delivery and audit the dropped or modified records."""

from pyspark.sql import DataFrame, SparkSession

from reelmetrics.operators import cleaning
from reelmetrics.queries.sql_parts import is_blank_sql
from reelmetrics.sources import files
from reelmetrics.sources.delivery import (
    read_csv_delivery,
    read_split_delivery,
    unpack_lines,
)
from reelmetrics.sources.scratch import resolve_output_folder
from reelmetrics.sources.tables import read_table, table_path, write_table

_NUMBER = r"([0-9]+\.?[0-9]*|\.[0-9]+)"
_CSV_FIELD = r'("(?:[^"\\]|\\.)*"|[^,]*)'


def _parse_id_sql(text: str) -> str:
    integer_part = (
        rf"regexp_replace({text}, '(?s)^[[:space:]]*([+-]?)([0-9]*).*', '\10\2')"
    )
    pattern = f"[[:space:]]*[+-]?{_NUMBER}[[:space:]]*"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({integer_part} AS INTEGER) END"


def _csv_field_sql(position: int) -> str:
    line_pattern = f"^{_CSV_FIELD}(?:,{_CSV_FIELD})?(?:,{_CSV_FIELD})?(?:,.*)?$"
    field = f"regexp_extract(line_text, '{line_pattern}', {position})"
    unquoted = rf"""regexp_replace({field}[2:-2], '\\(["\\])', '\1', 'g')"""
    return f"""nullif(if(starts_with({field}, '"'), {unquoted}, {field}), '')"""


def read_raw_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpack ``csv_lines`` into three CSV files and parse each line into three string fields."""
    delivery_dir = files.join_path(resolve_output_folder(spark, output_dir), "delivery")
    unpack_lines(spark, table_path(data_dir, "csv_lines"), delivery_dir)
    return cleaning.stack_delivery_fields(read_csv_delivery(spark, delivery_dir))


READ_RAW_CSV_SQL = f"""
SELECT file_name,
       {_csv_field_sql(1)} AS field_1, {_csv_field_sql(2)} AS field_2, {_csv_field_sql(3)} AS field_3
FROM csv_lines
WHERE file_name IN ('ratings', 'tags', 'movies')
  AND regexp_matches(line_text, '[^\\x00-\\x20]')
"""


def clean_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and cast ``ratings_raw``, and write the cleaned table."""
    cleaned_df = cleaning.clean_ratings(read_table(spark, data_dir, "ratings_raw"))
    return write_table(cleaned_df, resolve_output_folder(spark, output_dir), "ratings")


CLEAN_RATINGS_SQL = f"""
SELECT {_parse_id_sql("user_id")} AS user_id, {_parse_id_sql("movie_id")} AS movie_id,
       try_cast(rating AS FLOAT) AS rating
FROM ratings_raw AS raw
WHERE NOT {is_blank_sql("raw.user_id")} AND NOT {is_blank_sql("raw.movie_id")}
  AND regexp_full_match(raw.rating, '{_NUMBER}') AND try_cast(raw.rating AS FLOAT) <= 5
"""


def clean_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and cast ``tags_raw``, normalize the tags, and write the cleaned table."""
    cleaned_df = cleaning.clean_tags(read_table(spark, data_dir, "tags_raw"))
    return write_table(
        cleaned_df, resolve_output_folder(spark, output_dir), "movie_tags"
    )


TIDY_TAG = (
    f"if({is_blank_sql('tag')}, 'unknown', "
    "regexp_replace(trim(tag, ' '), '[^[:alnum:][:space:]]', '', 'g'))"
)

CLEAN_TAGS_SQL = f"""
SELECT {_parse_id_sql("user_id")} AS user_id, {_parse_id_sql("movie_id")} AS movie_id, {TIDY_TAG} AS tag
FROM tags_raw AS raw
WHERE NOT {is_blank_sql("raw.user_id")} AND NOT {is_blank_sql("raw.movie_id")}
"""


def clean_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and cast ``movies_raw``, normalize the genre lists, and write the cleaned table."""
    cleaned_df = cleaning.clean_movies(read_table(spark, data_dir, "movies_raw"))
    return write_table(cleaned_df, resolve_output_folder(spark, output_dir), "movies")


CLEAN_MOVIES_SQL = f"""
SELECT {_parse_id_sql("movie_id")} AS movie_id, title,
       if({is_blank_sql("genres")}, 'Unknown', regexp_replace(genres, '[^[:alpha:][:space:]|]', '', 'g'))
           AS genres
FROM movies_raw AS raw
WHERE NOT {is_blank_sql("raw.movie_id")} AND NOT {is_blank_sql("raw.title")}
"""


def quarantine_rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rejected raw rows with their rejection reason so the supplier can correct them."""
    rejected_df = cleaning.rejected_rows(read_split_delivery(spark, data_dir))
    return write_table(
        rejected_df, resolve_output_folder(spark, output_dir), "rejected_rows"
    )


_RAW_ROWS_WITH_REASON = f"""(
    SELECT 'ratings' AS table_name, user_id AS field_1, movie_id AS field_2, rating AS field_3,
           CASE WHEN {is_blank_sql("user_id")} THEN 'missing_user_id'
                WHEN {is_blank_sql("movie_id")} THEN 'missing_movie_id'
                WHEN {is_blank_sql("rating")} THEN 'missing_rating'
                WHEN NOT regexp_full_match(rating, '{_NUMBER}') THEN 'malformed_rating'
                WHEN coalesce(try_cast(rating AS FLOAT) > 5, true) THEN 'rating_out_of_range'
           END AS reason
    FROM ratings_raw
    UNION ALL
    SELECT 'tags', *, CASE WHEN {is_blank_sql("user_id")} THEN 'missing_user_id'
                           WHEN {is_blank_sql("movie_id")} THEN 'missing_movie_id' END
    FROM tags_raw
    UNION ALL
    SELECT 'movies', *, CASE WHEN {is_blank_sql("movie_id")} THEN 'missing_movie_id'
                             WHEN {is_blank_sql("title")} THEN 'missing_title' END
    FROM movies_raw
)"""

QUARANTINE_REJECTED_ROWS_SQL = (
    f"SELECT * FROM {_RAW_ROWS_WITH_REASON} WHERE reason IS NOT NULL"
)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw table's rows that lack a required field, have a bad rating or are valid."""
    return cleaning.cleaning_audit(read_split_delivery(spark, data_dir))


CLEANING_AUDIT_SQL = f"""
SELECT names.table_name, count(raw.table_name) AS raw_rows,
       count(*) FILTER (reason LIKE 'missing%') AS missing_field_rows,
       count(*) FILTER (reason NOT LIKE 'missing%') AS bad_rating_rows,
       count(raw.table_name) - count(reason) AS clean_rows
FROM (VALUES ('ratings'), ('tags'), ('movies')) AS names (table_name)
LEFT JOIN {_RAW_ROWS_WITH_REASON} AS raw USING (table_name)
GROUP BY names.table_name
"""


def required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count populated and blank values per raw field, and flag which fields are required."""
    return cleaning.audit_field_completeness(read_split_delivery(spark, data_dir))


REQUIRED_FIELDS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table_name}' AS table_name, '{field}' AS field_name,
           '{field}' NOT IN ('tag', 'genres') AS is_required,
           count(*) FILTER (NOT {is_blank_sql(field)}) AS filled_rows,
           count(*) FILTER ({is_blank_sql(field)}) AS blank_rows
    FROM {table_name}_raw
    """
    for table_name, fields in [
        ("ratings", ["user_id", "movie_id", "rating"]),
        ("tags", ["user_id", "movie_id", "tag"]),
        ("movies", ["movie_id", "title", "genres"]),
    ]
    for field in fields
)


def id_parsing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw IDs that cleaning silently changes or nulls, with their parsed values."""
    return cleaning.id_parsing_audit(read_split_delivery(spark, data_dir))


ID_PARSING_AUDIT_SQL = f"""
WITH ids AS (
    SELECT unnest([user_id, movie_id]) AS raw_id FROM ratings_raw
    UNION ALL SELECT unnest([user_id, movie_id]) FROM tags_raw
    UNION ALL SELECT movie_id FROM movies_raw
)
SELECT raw_id, {_parse_id_sql("raw_id")} AS parsed_id, count(*) AS occurrences
FROM ids WHERE NOT {is_blank_sql("raw_id")}
GROUP BY raw_id HAVING parsed_id::VARCHAR IS DISTINCT FROM raw_id
"""
