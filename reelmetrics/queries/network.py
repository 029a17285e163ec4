"""Queries on the bipartite user-movie rating graph."""

from pyspark.sql import DataFrame, SparkSession

from reelmetrics.graph import biases, components, core, pagerank
from reelmetrics.queries.sql_parts import RATINGS_WITH_IDS, LIKES
from reelmetrics.sources.tables import read_table


def bias_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie means adjusted for user bias, and user means adjusted for movie bias."""
    return biases.bias_adjusted_ratings(read_table(spark, data_dir, "ratings"))


_BIAS_SWEEPS = ",".join(f"""
    movies_{iteration} AS (
        SELECT movie_id, count(*) AS n, sum(deviation - bias) / (count(*) + 15) AS bias
        FROM deviations JOIN users_{iteration - 1} USING (user_id) GROUP BY movie_id
    ),
    users_{iteration} AS (
        SELECT user_id, count(*) AS n, sum(deviation - bias) / (count(*) + 15) AS bias
        FROM deviations JOIN movies_{iteration} USING (movie_id) GROUP BY user_id
    )""" for iteration in range(1, 11))

BIAS_ADJUSTED_RATINGS_SQL = f"""
WITH overall AS (SELECT avg(rating::DOUBLE) AS mean FROM {RATINGS_WITH_IDS}),
deviations AS (SELECT *, rating::DOUBLE - mean AS deviation FROM {RATINGS_WITH_IDS}, overall),
users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM deviations),
{_BIAS_SWEEPS}
SELECT 'user' AS subject, user_id AS subject_id, n AS rating_count, mean + bias AS adjusted_rating
FROM users_10, overall
UNION ALL SELECT 'movie', movie_id, n, mean + bias FROM movies_10, overall
"""


def movie_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's PageRank in the graph of users and the movies they like."""
    return pagerank.movie_pagerank(read_table(spark, data_dir, "ratings"))


_PAGERANK_STEPS = ",".join(f"""
    scores_{iteration} AS (
        SELECT target AS node, count(*) AS degree, 0.15 + 0.85 * sum(score / degree) AS score
        FROM arcs JOIN scores_{iteration - 1} ON source = node GROUP BY target
    )""" for iteration in range(1, 11))

MOVIE_PAGERANK_SQL = f"""
WITH edges AS (SELECT 'u' || user_id AS source, 'm' || movie_id AS target FROM {LIKES}),
arcs AS (SELECT source, target FROM edges UNION ALL SELECT target, source FROM edges),
scores_0 AS (
    SELECT source AS node, count(*) AS degree, 1::DOUBLE AS score FROM arcs GROUP BY source
),
{_PAGERANK_STEPS}
SELECT node[2:]::BIGINT AS movie_id, degree AS liker_count, score FROM scores_10 WHERE node[1] = 'm'
"""


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rating graph's connected components; scores are not comparable across them."""
    return components.rating_graph_components(read_table(spark, data_dir, "ratings"))


def core_audience_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie scores within the k-core of the rating graph, with k = 15."""
    return core.core_audience_ratings(read_table(spark, data_dir, "ratings"))
