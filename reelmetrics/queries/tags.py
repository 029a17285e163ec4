"""Tag analytics queries for movies, ratings and users."""

from pyspark.sql import DataFrame, SparkSession

from reelmetrics.operators import tags
from reelmetrics.plans.datasets import publish_dataset
from reelmetrics.queries.movies import movie_rating_stats
from reelmetrics.queries.sql_parts import (
    DISTINCT_MOVIE_GENRES,
    RATINGS_WITH_IDS,
    MOVIE_STATS,
    DISTINCT_MOVIE_TAGS,
    round_sql,
)
from reelmetrics.sources.scratch import resolve_output_folder
from reelmetrics.sources.tables import read_table, read_tables


def _load_tags_and_stats(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "movie_tags"), movie_rating_stats(
        spark, data_dir
    )


def _load_rated_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.rated_movie_tags(*_load_tags_and_stats(spark, data_dir))


_RATED_TAGS = f"{DISTINCT_MOVIE_TAGS} JOIN {MOVIE_STATS} USING (movie_id)"

_TAG_USES = """(
    SELECT DISTINCT * FROM movie_tags
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND tag <> ''
)"""


def distinct_movie_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct tags for each movie."""
    return tags.distinct_movie_tags(read_table(spark, data_dir, "movie_tags"))


DISTINCT_MOVIE_TAGS_SQL = (
    "SELECT DISTINCT movie_id, tag FROM movie_tags WHERE tag <> ''"
)


def high_score_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the top 10 tags by number of movies with a mean rating of at least 4."""
    report = tags.top_tags_by_score_band(_load_rated_tags(spark, data_dir), "high")
    return publish_dataset(
        report, resolve_output_folder(spark, output_dir), "high_score_tags"
    )


HIGH_SCORE_TAGS_SQL = f"""
SELECT tag, count(*) AS tag_count FROM {_RATED_TAGS}
WHERE mean_rating >= 4 GROUP BY tag ORDER BY tag_count DESC, tag LIMIT 10
"""


def low_score_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the top 10 tags by number of movies with a mean rating of at most 2."""
    report = tags.top_tags_by_score_band(_load_rated_tags(spark, data_dir), "low")
    return publish_dataset(
        report, resolve_output_folder(spark, output_dir), "low_score_tags"
    )


LOW_SCORE_TAGS_SQL = f"""
SELECT tag, count(*) AS tag_count FROM {_RATED_TAGS}
WHERE mean_rating <= 2 GROUP BY tag ORDER BY tag_count DESC, tag LIMIT 10
"""


def tag_rating_preference(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the average movie rating per tag, for tags on at least 10 movies."""
    report = tags.tag_rating_preference(_load_rated_tags(spark, data_dir))
    return publish_dataset(
        report, resolve_output_folder(spark, output_dir), "tag_rating_preference"
    )


TAG_RATING_PREFERENCE_SQL = f"""
SELECT tag, floor(sum(round(avg_rating * 100)) / count(*) + 0.5) / 100 AS avg_rating,
       count(DISTINCT movie_id) AS movie_count, count(*) AS row_count
FROM {_RATED_TAGS} GROUP BY tag HAVING movie_count >= 10
"""


def tag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input rows of the tag preference analysis and those that match a rated movie."""
    movie_tags, stats = _load_tags_and_stats(spark, data_dir)
    return tags.tag_audit(tags.tags_with_stats(movie_tags, stats), stats)


TAG_AUDIT_SQL = f"""
SELECT 'distinct_movie_tags' AS stage, count(*) AS row_count FROM ({DISTINCT_MOVIE_TAGS_SQL})
UNION ALL SELECT 'rated_movies', count(*) FROM {MOVIE_STATS}
UNION ALL SELECT 'rated_movie_tags', count(*) FROM {_RATED_TAGS}
"""


def tag_score_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's odds ratio between high-scoring and low-scoring movies."""
    return tags.tag_score_contrast(*_load_tags_and_stats(spark, data_dir))


TAG_SCORE_CONTRAST_SQL = f"""
WITH bands AS (
    SELECT count(DISTINCT movie_id) FILTER (mean_rating >= 4) AS high,
           count(DISTINCT movie_id) FILTER (mean_rating <= 2) AS low
    FROM {_RATED_TAGS}
),
counts AS (
    SELECT tag, count(*) FILTER (mean_rating >= 4) AS high_count,
           count(*) FILTER (mean_rating <= 2) AS low_count
    FROM {DISTINCT_MOVIE_TAGS} LEFT JOIN {MOVIE_STATS} USING (movie_id) GROUP BY tag HAVING count(*) >= 10
)
SELECT counts.*, ((high_count + 0.5) / (high - high_count + 0.5))
                 / ((low_count + 0.5) / (low - low_count + 0.5)) AS odds_ratio
FROM counts, bands
"""


def movie_tag_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 tags per movie by TF-IDF, which down-weights common tags."""
    return tags.movie_tag_relevance(read_table(spark, data_dir, "movie_tags"))


MOVIE_TAG_RELEVANCE_SQL = f"""
WITH counts AS (
    SELECT movie_id, tag, count(*) AS tagger_count, count(*) OVER (PARTITION BY tag) AS carriers,
           (SELECT count(DISTINCT movie_id) FROM {_TAG_USES}) AS all_movies
    FROM {_TAG_USES} GROUP BY movie_id, tag
),
scored AS (
    SELECT *, {round_sql("tagger_count * ln(all_movies / carriers)", 6)} AS relevance FROM counts
)
SELECT movie_id, (row_number() OVER best_first)::INTEGER AS tag_rank, tag, tagger_count, relevance
FROM scored WINDOW best_first AS (PARTITION BY movie_id ORDER BY relevance DESC, tag)
QUALIFY tag_rank <= 5
"""


def genre_tag_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most overrepresented tags per genre."""
    return tags.genre_tag_profiles(
        *read_tables(spark, data_dir, "movie_tags", "movies")
    )


GENRE_TAG_PROFILES_SQL = f"""
WITH tagged AS (SELECT *, count(*) OVER (PARTITION BY tag) AS with_tag FROM {DISTINCT_MOVIE_TAGS}),
described AS (
    SELECT *, count(DISTINCT movie_id) OVER (PARTITION BY genre) AS in_genre
    FROM tagged JOIN {DISTINCT_MOVIE_GENRES} USING (movie_id)
),
counts AS (
    SELECT genre, tag, count(*) AS movie_count,
           with_tag * in_genre / (SELECT count(DISTINCT movie_id) FROM tagged) AS expected
    FROM described GROUP BY genre, tag, with_tag, in_genre
)
SELECT genre, (row_number() OVER most_telling_first)::INTEGER AS tag_rank, tag, movie_count,
       movie_count / expected AS lift
FROM counts WHERE movie_count > expected
WINDOW most_telling_first AS (PARTITION BY genre ORDER BY movie_count - expected DESC, tag)
QUALIFY tag_rank <= 10
"""


def tagger_rating_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare taggers' own ratings with the overall mean ratings of the tagged movies, per tag."""
    return tags.tagger_rating_preference(
        *read_tables(spark, data_dir, "movie_tags", "ratings")
    )


TAGGER_RATING_PREFERENCE_SQL = f"""
WITH own AS (SELECT user_id, movie_id, avg(rating::DOUBLE) AS own_rating FROM ratings GROUP BY ALL)
SELECT tag, count(*) AS use_count, count(DISTINCT movie_id) AS movie_count,
       avg(own_rating) AS tagger_rating, avg(mean_rating) AS crowd_rating
FROM {_TAG_USES} JOIN own USING (user_id, movie_id) JOIN {MOVIE_STATS} USING (movie_id)
GROUP BY tag HAVING movie_count >= 10
"""


def user_tag_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 3 tags by that user's average rating of movies with the tag."""
    return tags.user_tag_preference(
        *read_tables(spark, data_dir, "ratings", "movie_tags")
    )


USER_TAG_PREFERENCE_SQL = f"""
WITH leading_tags AS (
    SELECT movie_id, tag FROM movie_tags WHERE tag <> '' GROUP BY movie_id, tag
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY count(*) DESC, tag) <= 5
),
qualifying AS (
    SELECT user_id, tag, {round_sql("avg(rating::DOUBLE)")} AS avg_rating,
           count(DISTINCT movie_id) AS movie_count
    FROM {RATINGS_WITH_IDS} JOIN leading_tags USING (movie_id)
    GROUP BY user_id, tag HAVING movie_count >= 3
)
SELECT user_id, (row_number() OVER best_first)::INTEGER AS tag_rank, tag, avg_rating, movie_count
FROM qualifying
WINDOW best_first AS (PARTITION BY user_id ORDER BY avg_rating DESC, movie_count DESC, tag)
QUALIFY tag_rank <= 3
"""
