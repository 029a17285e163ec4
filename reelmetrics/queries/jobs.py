"""Jobs for the CSV-to-JSON pipeline (preprocessing, analysis, export) and table maintenance."""

from pyspark.sql import DataFrame, SparkSession

from reelmetrics.operators.consistency import user_genre_consistency
from reelmetrics.plans.analysis import analyze
from reelmetrics.plans.consolidation import consolidate
from reelmetrics.plans.datasets import DATASETS
from reelmetrics.plans.deliveries import apply_delivery
from reelmetrics.plans.export import export_json
from reelmetrics.plans.preprocess import preprocess
from reelmetrics.plans.refresh import full_refresh, run_stage_if_needed
from reelmetrics.queries import audits, cleaning, movies, tags, upserts, users
from reelmetrics.queries.sql_parts import DISTINCT_MOVIE_GENRES, TITLES, round_sql
from reelmetrics.sources import files
from reelmetrics.sources.delivery import unpack_lines
from reelmetrics.sources.published import publish_csv, publish_json
from reelmetrics.sources.scratch import resolve_output_folder
from reelmetrics.sources.tables import read_table, read_tables, table_path

# These CTEs shadow the stored tables so any query can run on the cleaned ``csv_lines`` instead.
_WITH_CLEANED_CSV_LINES = f"""
WITH fields AS ({cleaning.READ_RAW_CSV_SQL}),
ratings_raw (user_id, movie_id, rating) AS (
    SELECT field_1, field_2, field_3 FROM fields WHERE file_name = 'ratings'),
tags_raw (user_id, movie_id, tag) AS (
    SELECT field_1, field_2, field_3 FROM fields WHERE file_name = 'tags'),
movies_raw (movie_id, title, genres) AS (
    SELECT field_1, field_2, field_3 FROM fields WHERE file_name = 'movies'),
ratings AS ({cleaning.CLEAN_RATINGS_SQL}),
movie_tags AS ({cleaning.CLEAN_TAGS_SQL}),
movies AS ({cleaning.CLEAN_MOVIES_SQL})
"""

_DATASET_DEFINITIONS = {
    "rating_distribution": movies.RATING_DISTRIBUTION_SQL,
    "top_active_users": users.TOP_ACTIVE_USERS_SQL,
    "top_decile_contribution": users.TOP_DECILE_CONTRIBUTION_SQL,
    "top_user_genre_preference": users.TOP_USER_GENRE_PREFERENCE_SQL,
    "genre_distribution": movies.GENRE_DISTRIBUTION_SQL,
    "top_rated_movies": movies.TOP_RATED_MOVIES_SQL,
    "user_genre_consistency": users.USER_GENRE_CONSISTENCY_SQL,
    "consistency_distribution": users.CONSISTENCY_DISTRIBUTION_SQL,
    "high_score_tags": tags.HIGH_SCORE_TAGS_SQL,
    "low_score_tags": tags.LOW_SCORE_TAGS_SQL,
    "tag_rating_preference": tags.TAG_RATING_PREFERENCE_SQL,
}


def _unpack_delivery(spark: SparkSession, data_dir: str, output_dir: str) -> str:
    delivery_dir = files.join_path(output_dir, "delivery")
    run_stage_if_needed(
        spark, unpack_lines, table_path(data_dir, "csv_lines"), delivery_dir
    )
    return delivery_dir


def preprocess_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the CSV files in ``csv_lines`` to cleaned Parquet tables, and return row counts."""
    output_dir = resolve_output_folder(spark, output_dir)
    delivery_dir = _unpack_delivery(spark, data_dir, output_dir)
    return preprocess(spark, delivery_dir, files.join_path(output_dir, "tables"))


def _table_summary_sql(file_name: str, table_name: str, null_id_condition: str) -> str:
    return f"""
    SELECT '{file_name}' AS table_name, (SELECT count(*) FROM {file_name}_raw) AS raw_rows,
           count(*) AS clean_rows, count(*) FILTER ({null_id_condition}) AS null_id_rows,
           count(DISTINCT movie_id) AS movie_count
    FROM {table_name}
    """


PREPROCESS_JOB_SQL = f"""
{_WITH_CLEANED_CSV_LINES}
{_table_summary_sql("ratings", "ratings", "user_id IS NULL OR movie_id IS NULL")}
UNION ALL {_table_summary_sql("tags", "movie_tags", "user_id IS NULL OR movie_id IS NULL")}
UNION ALL {_table_summary_sql("movies", "movies", "movie_id IS NULL")}
"""


def analysis_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the eleven user, movie and tag reports as CSV, and return their manifest."""
    return analyze(
        spark,
        data_dir,
        files.join_path(resolve_output_folder(spark, output_dir), "reports"),
    )


ANALYSIS_JOB_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS dataset, count(*) AS row_count,
           coalesce(sum({DATASETS[name].control}), 0)::DOUBLE AS control_total
    FROM ({dataset_sql})
    """ for name, dataset_sql in _DATASET_DEFINITIONS.items())


def export_json_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the eleven reports, export them as JSON records, and reconcile every field."""
    output_dir = resolve_output_folder(spark, output_dir)
    reports_dir = files.join_path(output_dir, "reports")
    analyze(spark, data_dir, reports_dir)
    return export_json(spark, reports_dir, files.join_path(output_dir, "exports"))


def _exported_fields_sql(name: str) -> str:
    def field_summary_sql(field: str, data_type: str) -> str:
        value_expr = f"length({field})" if data_type == "string" else round_sql(field)
        return f"""{{
            'field_name': '{field}', 'record_count': count(*),
            'null_count': count(*) - count({field}),
            'field_total': coalesce(sum({value_expr}), 0)::DOUBLE
        }}"""

    return ", ".join(
        field_summary_sql(*column.split())
        for column in DATASETS[name].schema.split(",")
    )


EXPORT_JSON_JOB_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS dataset, unnest(fields, recursive := true)
    FROM (SELECT [{_exported_fields_sql(name)}] AS fields FROM ({dataset_sql}))
    """ for name, dataset_sql in _DATASET_DEFINITIONS.items())


def full_refresh_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run cleaning, analysis and export on ``csv_lines``, resuming any interrupted run."""
    output_dir = resolve_output_folder(spark, output_dir)
    return full_refresh(
        spark, _unpack_delivery(spark, data_dir, output_dir), output_dir
    )


FULL_REFRESH_JOB_SQL = (
    f"{_WITH_CLEANED_CSV_LINES} SELECT * FROM ({tags.TAG_RATING_PREFERENCE_SQL})"
)


def apply_delivery_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a delivery into all three stored tables, republish the reports and log their changes."""
    return apply_delivery(spark, data_dir, resolve_output_folder(spark, output_dir))


_WITH_DELIVERY = f"""
WITH ratings AS (FROM main.ratings UNION ALL ({cleaning.CLEAN_RATINGS_SQL})),
movie_tags AS (FROM main.movie_tags UNION ALL ({cleaning.CLEAN_TAGS_SQL})),
merged AS ({upserts.UPSERT_MOVIE_CATALOG_SQL}),
movies AS (SELECT movie_id, title, genres FROM merged)
"""


def _dataset_changes_sql(name: str, dataset_sql: str) -> str:
    rows_by_key_sql = f"""
        SELECT row({", ".join(["1", *DATASETS[name].key])}) AS dataset_key, count(*) AS size,
               list(report ORDER BY report) AS content
        FROM ({dataset_sql}) AS report GROUP BY 1
    """
    return f"""
    SELECT '{name}' AS dataset,
           coalesce(sum(was.size), 0)::BIGINT AS rows_before,
           coalesce(sum(now.size), 0)::BIGINT AS rows_after,
           count(*) FILTER (was.size IS NULL) AS added_keys,
           count(*) FILTER (now.size IS NULL) AS removed_keys,
           count(*) FILTER (was.content <> now.content) AS changed_keys
    FROM ({rows_by_key_sql}) AS was FULL JOIN ({_WITH_DELIVERY} {rows_by_key_sql}) AS now
        ON was.dataset_key IS NOT DISTINCT FROM now.dataset_key
    """


APPLY_DELIVERY_JOB_SQL = " UNION ALL ".join(
    _dataset_changes_sql(name, dataset_sql)
    for name, dataset_sql in _DATASET_DEFINITIONS.items()
)


def consolidate_tables_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate movies and ratings, normalize tag spellings, and quarantine unmatched rows."""
    return consolidate(spark, data_dir, resolve_output_folder(spark, output_dir))


CONSOLIDATE_TABLES_JOB_SQL = f"""
WITH lowered AS (
    SELECT *, translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS small
    FROM {TITLES}
),
listed AS (
    SELECT movie_id, title, min(movie_id) OVER same_title AS merged_id FROM lowered
    WINDOW same_title AS (PARTITION BY trim(regexp_replace(small, '[[:space:]]+', ' ', 'g'), ' '))
),
catalog AS (
    SELECT merged_id, arg_min(title, movie_id) AS title, count(DISTINCT movie_id) AS id_count,
           coalesce(string_agg(DISTINCT genre, '|' ORDER BY genre), '') AS genres
    FROM listed LEFT JOIN {DISTINCT_MOVIE_GENRES} USING (movie_id) GROUP BY merged_id
),
rated AS (
    SELECT merged_id, count(*) AS raters, avg(rating) AS mean_rating
    FROM (
        SELECT merged_id, avg(rating::DOUBLE) AS rating FROM ratings JOIN listed USING (movie_id)
        WHERE user_id IS NOT NULL GROUP BY merged_id, user_id)
    GROUP BY merged_id
),
tagged AS (
    SELECT merged_id, count(DISTINCT (user_id, coalesce(preferred_tag, tag))) AS uses
    FROM movie_tags JOIN listed USING (movie_id)
    LEFT JOIN ({audits.TAG_SPELLING_VARIANTS_SQL}) USING (tag)
    WHERE user_id IS NOT NULL AND regexp_matches(tag, '[^[:space:]]') GROUP BY merged_id
)
SELECT merged_id AS movie_id, title, genres, id_count, coalesce(raters, 0) AS rating_count,
       mean_rating, coalesce(uses, 0) AS tag_count
FROM catalog LEFT JOIN rated USING (merged_id) LEFT JOIN tagged USING (merged_id)
"""


def published_csv_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the movie catalog as a CSV directory and read all rows back."""
    path = files.join_path(resolve_output_folder(spark, output_dir), "catalog")
    return publish_csv(read_table(spark, data_dir, "movies"), path)


PUBLISHED_CSV_ROUNDTRIP_SQL = """
SELECT movie_id, nullif(title, '') AS title, nullif(genres, '') AS genres FROM movies
"""


def published_json_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the user genre consistency report as JSON and read all records back."""
    report_df = user_genre_consistency(
        *read_tables(spark, data_dir, "ratings", "movies")
    )
    path = files.join_path(
        resolve_output_folder(spark, output_dir), "exports", "user_genre_consistency"
    )
    return publish_json(report_df, path)


PUBLISHED_JSON_ROUNDTRIP_SQL = f"""
SELECT * REPLACE ({round_sql("rating_gap")} AS rating_gap) FROM ({users.USER_GENRE_CONSISTENCY_SQL})
"""
