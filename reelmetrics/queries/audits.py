"""Data quality checks on stored tables, deliveries and feeds for issues that distort reports."""

from pyspark.sql import DataFrame, SparkSession

from reelmetrics.operators import audits
from reelmetrics.operators.catalog import movie_genres
from reelmetrics.operators.cleaning import clean_ratings
from reelmetrics.queries.cleaning import CLEAN_RATINGS_SQL
from reelmetrics.queries.sql_parts import GENRE_ROWS, MOVIE_STATS, round_sql
from reelmetrics.sources.tables import read_table, read_tables


def catalog_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie ids missing from or duplicated in the catalog, with rating and tag counts."""
    tables = read_tables(spark, data_dir, "movies", "ratings", "movie_tags")
    return audits.catalog_key_audit(*tables)


CATALOG_KEY_AUDIT_SQL = """
WITH counts AS (
    SELECT movie_id, count(DISTINCT listing) AS versions, count(listing) AS listing_count,
           count(rating) AS rating_count, count(tag) AS tag_count
    FROM (
        SELECT movie_id, [title, genres] AS listing FROM movies
        UNION ALL BY NAME SELECT movie_id, rating FROM ratings
        UNION ALL BY NAME SELECT movie_id, tag FROM movie_tags
    )
    WHERE movie_id IS NOT NULL GROUP BY movie_id
)
SELECT movie_id,
       CASE versions WHEN 0 THEN 'unlisted' WHEN 1 THEN 'repeated' ELSE 'conflicting' END
           AS problem,
       listing_count, rating_count, tag_count
FROM counts WHERE listing_count <> 1
"""


def repeated_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who rated the same movie more than once, which inflates counts and means."""
    return audits.repeated_ratings(read_table(spark, data_dir, "ratings"))


REPEATED_RATINGS_SQL = """
SELECT user_id, movie_id, count(*) AS rating_count, count(DISTINCT rating) AS value_count,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
GROUP BY user_id, movie_id HAVING count(*) >= 2
"""


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies listed under multiple ids, which splits their ratings across those ids."""
    return audits.duplicate_titles(*read_tables(spark, data_dir, "movies", "ratings"))


DUPLICATE_TITLES_SQL = f"""
WITH lowered AS (
    SELECT movie_id,
           translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS title
    FROM movies WHERE movie_id IS NOT NULL
),
keyed AS (
    SELECT DISTINCT movie_id,
           trim(regexp_replace(title, '[[:space:]]+', ' ', 'g'), ' ') AS title_key
    FROM lowered
)
SELECT title_key, movie_id, count(*) OVER (PARTITION BY title_key) AS id_count,
       coalesce(rating_count, 0) AS rating_count
FROM keyed LEFT JOIN {MOVIE_STATS} USING (movie_id) QUALIFY id_count >= 2
"""


def _spelling_variants_sql(relation: str, text: str) -> str:
    return f"""
    WITH keyed AS (
        SELECT *, regexp_replace(lower({text}), '[[:space:]]', '', 'g') AS bare FROM {relation}
    ),
    spellings AS (
        SELECT bare, {text}, count(*) AS use_count FROM keyed WHERE bare <> '' GROUP BY ALL
    ),
    variants AS (
        SELECT bare, count(DISTINCT movie_id) AS group_movie_count
        FROM keyed GROUP BY bare HAVING count(DISTINCT {text}) >= 2
    )
    SELECT {text}, first({text}) OVER most_used_first AS preferred_{text},
           use_count, group_movie_count
    FROM spellings JOIN variants USING (bare)
    WINDOW most_used_first AS (PARTITION BY bare ORDER BY use_count DESC, {text})
    """


def tag_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map tags that differ only in case or whitespace to their most frequent spelling."""
    return audits.spelling_variants(read_table(spark, data_dir, "movie_tags"), "tag")


TAG_SPELLING_VARIANTS_SQL = _spelling_variants_sql("movie_tags", "tag")


def genre_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find genres that differ only in case or whitespace, which genre reports count separately."""
    return audits.spelling_variants(
        movie_genres(read_table(spark, data_dir, "movies")), "genre"
    )


GENRE_SPELLING_VARIANTS_SQL = _spelling_variants_sql(GENRE_ROWS, "genre")


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare incoming and stored rating distributions to detect a rating scale change early."""
    stored, incoming = read_tables(spark, data_dir, "ratings", "ratings_raw")
    return audits.rating_drift(stored, clean_ratings(incoming))


DELIVERY_DRIFT_SQL = f"""
WITH counts AS (
    SELECT rating, count(*) FILTER (NOT is_new) AS stored_count,
           count(*) FILTER (is_new) AS delivered_count
    FROM (
        SELECT rating, false AS is_new FROM ratings
        UNION ALL SELECT rating, true FROM ({CLEAN_RATINGS_SQL})
    )
    GROUP BY rating
),
totals AS (
    SELECT greatest(sum(stored_count), 1) AS all_old, greatest(sum(delivered_count), 1) AS all_new
    FROM counts
)
SELECT rating, stored_count, {round_sql("stored_count / all_old * 100")} AS stored_pct,
       delivered_count, {round_sql("delivered_count / all_new * 100")} AS delivered_pct,
       {round_sql("delivered_pct - stored_pct")} AS pct_shift
FROM counts, totals
"""


def feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, invalid, late and future-dated events per feed and day."""
    return audits.feed_audit(
        *read_tables(spark, data_dir, "rating_events", "tag_events")
    )


FEED_AUDIT_SQL = """
WITH deliveries AS (
    SELECT 'ratings' AS feed, *, epoch_us(received_at) - epoch_us(rated_at) AS delay,
           coalesce(rating BETWEEN 0 AND 5, false) AS has_value
    FROM rating_events
    UNION ALL BY NAME
    SELECT 'tags' AS feed, *, epoch_us(received_at) - epoch_us(tagged_at) AS delay,
           true AS has_value
    FROM tag_events
)
SELECT feed, make_timestamp(epoch_us(received_at))::DATE AS received_day,
       count(DISTINCT event_id) AS event_count, count(*) - event_count AS redelivery_count,
       count(DISTINCT event_id)
           FILTER (user_id IS NULL OR movie_id IS NULL OR delay IS NULL OR NOT has_value)
           AS invalid_count,
       count(DISTINCT event_id) FILTER (delay > 3600e6) AS late_count,
       count(DISTINCT event_id) FILTER (delay < 0) AS early_count,
       max(delay) / 1e6 AS max_delay_seconds
FROM deliveries GROUP BY feed, received_day
"""
