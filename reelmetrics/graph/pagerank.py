"""PageRank centrality of movies in the graph of users and the movies they like."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from reelmetrics.graph.bipartite import bipartite
from reelmetrics.operators.ratings import liked_pairs
from reelmetrics.sources.scratch import IterationState, materialize

_STEPS_PER_JOB = 5


def movie_pagerank(
    ratings: DataFrame, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return each liked movie's liker count and PageRank after ``steps`` iterations.

    Scores start at 1. Movie scores depend only on the previous iteration's user scores and vice
    versa, so each iteration computes just one side of the graph, which halves the work.
    """
    likes = materialize(liked_pairs(ratings))
    key, other_key = ("user_id", "movie_id") if steps % 2 else ("movie_id", "user_id")
    degree = count("*").alias("degree")
    contribution = (col("score") / col("degree")).alias("share")
    score = (1 - damping + damping * F.sum("share")).alias("score")
    state = IterationState()
    with bipartite(likes) as graph:
        nodes = likes.groupBy(key).agg(degree, lit(1.0).alias("score"))
        for step in range(1, steps + 1):
            edges = graph.along_edges(nodes.select(key, contribution), key)
            key, other_key = other_key, key
            nodes = edges.groupBy(key).agg(degree, score)
            if step % _STEPS_PER_JOB == 0 or step == steps:
                nodes = state.advance(nodes)
    return nodes.withColumnRenamed("degree", "liker_count")
