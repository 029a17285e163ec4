"""Movie, user and tag similarity queries, and recommendations based on them."""

from pyspark.sql import DataFrame, SparkSession

from reelmetrics.operators import associations, set_similarity
from reelmetrics.queries.sql_parts import (
    RATINGS_WITH_IDS,
    LIKES,
    DISTINCT_MOVIE_TAGS,
    round_sql,
)
from reelmetrics.sources.tables import read_table

_PAIR_RATINGS = f"""(
    SELECT user_id, movie_id, avg(rating::DOUBLE) AS rating FROM {RATINGS_WITH_IDS} GROUP BY ALL
)"""


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tag pairs that co-occur on at least ten movies, for suggestions and synonym merging."""
    return associations.tag_cooccurrence(read_table(spark, data_dir, "movie_tags"))


TAG_COOCCURRENCE_SQL = f"""
WITH tagged AS (SELECT *, count(*) OVER (PARTITION BY tag) AS carriers FROM {DISTINCT_MOVIE_TAGS})
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS movie_count,
       count(*) / (a.carriers + b.carriers - count(*)) AS jaccard,
       count(*) * (SELECT count(DISTINCT movie_id) FROM tagged) / (a.carriers * b.carriers) AS lift
FROM tagged AS a JOIN tagged AS b ON a.movie_id = b.movie_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.carriers, b.carriers HAVING count(*) >= 10
"""


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's top ten neighbours by cosine similarity, with at least 5 common raters."""
    return associations.similar_movies(read_table(spark, data_dir, "ratings"))


SIMILAR_MOVIES_SQL = f"""
WITH vectors AS (
    SELECT *, sqrt(sum(rating * rating) OVER (PARTITION BY movie_id)) AS norm
    FROM {_PAIR_RATINGS} QUALIFY norm > 0
),
pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS common_raters,
           {round_sql("sum(a.rating * b.rating) / any_value(a.norm * b.norm)", 6)} AS similarity_score
    FROM vectors AS a JOIN vectors AS b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id HAVING count(*) >= 5
)
SELECT movie_id, (row_number() OVER nearest_first)::INTEGER AS neighbour_rank,
       similar_movie_id, common_raters, similarity_score
FROM pairs WHERE similarity_score > 0
WINDOW nearest_first AS (PARTITION BY movie_id ORDER BY similarity_score DESC, similar_movie_id)
QUALIFY neighbour_rank <= 10
"""


def neighbour_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unrated movies per user, based on similarity to the movies they liked."""
    return associations.neighbour_recommendations(
        read_table(spark, data_dir, "ratings")
    )


NEIGHBOUR_RECOMMENDATIONS_SQL = f"""
WITH candidates AS (
    SELECT user_id, similar_movie_id AS movie_id,
           sum(similarity_score::DECIMAL(18, 6))::DOUBLE AS score, count(*) AS source_count
    FROM {_PAIR_RATINGS} JOIN ({SIMILAR_MOVIES_SQL}) USING (movie_id)
    WHERE rating >= 4 GROUP BY user_id, similar_movie_id
)
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id))::INTEGER
           AS movie_rank,
       movie_id, score, source_count
FROM candidates ANTI JOIN ratings USING (user_id, movie_id) QUALIFY movie_rank <= 5
"""


def movies_liked_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or three movies liked by at least 15 users, for bundling."""
    return associations.movies_liked_together(read_table(spark, data_dir, "ratings"))


MOVIES_LIKED_TOGETHER_SQL = f"""
WITH population AS (SELECT count(DISTINCT user_id) AS users FROM {LIKES}),
likes AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) / users AS share FROM {LIKES}, population
),
pairs AS (
    SELECT a.user_id, a.movie_id AS movie_a, b.movie_id AS movie_b,
           a.users * a.share * b.share AS expected
    FROM likes AS a JOIN likes AS b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
    QUALIFY count(*) OVER (PARTITION BY movie_a, movie_b) >= 15
),
liked_sets AS (
    SELECT movie_a, movie_b, NULL::BIGINT AS movie_c, expected FROM pairs
    UNION ALL
    SELECT movie_a, movie_b, movie_id, expected * share
    FROM pairs JOIN likes USING (user_id) WHERE movie_id > movie_b
)
SELECT movie_a, movie_b, movie_c, count(*) AS user_count, count(*) / any_value(expected) AS lift
FROM liked_sets GROUP BY movie_a, movie_b, movie_c HAVING count(*) >= 15
"""


def approx_similar_tagged_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie pairs with at least five tags each and tag-set Jaccard similarity >= 0.5."""
    return set_similarity.similar_tagged_movies(
        read_table(spark, data_dir, "movie_tags")
    )


APPROX_SIMILAR_TAGGED_MOVIES_SQL = f"""
WITH tagged AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS size FROM {DISTINCT_MOVIE_TAGS} QUALIFY size >= 5
)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS shared_tags,
       count(*) / (any_value(a.size + b.size) - count(*)) AS jaccard
FROM tagged AS a JOIN tagged AS b ON a.tag = b.tag AND a.movie_id < b.movie_id
GROUP BY movie_a, movie_b HAVING jaccard >= 0.5
"""


def approx_lookalike_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs with at least ten movies each and movie-set Jaccard similarity >= 0.5."""
    return set_similarity.find_similar_users(read_table(spark, data_dir, "ratings"))


APPROX_LOOKALIKE_USERS_SQL = f"""
WITH rated AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM {_PAIR_RATINGS} QUALIFY size >= 10
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_movies,
       count(*) / (any_value(a.size + b.size) - count(*)) AS jaccard
FROM rated AS a JOIN rated AS b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
GROUP BY user_a, user_b HAVING jaccard >= 0.5
"""
