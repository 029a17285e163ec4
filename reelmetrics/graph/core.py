"""Core audience analysis based on the k-core of the rating graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from reelmetrics.graph.bipartite import BipartiteGraph, bipartite
from reelmetrics.operators.movies import MIN_RATINGS
from reelmetrics.operators.ratings import repartition_by_pair, rating_totals
from reelmetrics.operators.skew import Spread, estimate_num_partitions
from reelmetrics.sources.scratch import (
    IterationState,
    materialize,
    release,
    materialized_row_count,
)

_MAX_SWEEPS_PER_JOB = 3


def core_audience_ratings(
    ratings: DataFrame, min_degree: int = MIN_RATINGS
) -> DataFrame:
    """Return the movies in the k-core with their mean rating by core users and by all users.

    The k-core is the largest subgraph in which every user and movie has at least ``min_degree``
    distinct neighbours.
    """
    pair_totals = materialize(
        rating_totals(repartition_by_pair(ratings), "user_id", "movie_id")
    )
    core_users = _find_core_users(pair_totals.select("user_id", "movie_id"), min_degree)
    in_core = col("in_core")
    core_rating_sum, core_rating_count = (
        F.sum(when(in_core, col(column))) for column in ("rating_sum", "rating_count")
    )
    return (
        _join_users(pair_totals, core_users.withColumn("in_core", lit(True)), "left")
        .groupBy("movie_id")
        .agg(
            count(in_core).alias("core_raters"),
            (core_rating_sum / core_rating_count).alias("core_mean"),
            (F.sum("rating_sum") / F.sum("rating_count")).alias("overall_mean"),
        )
        .filter(col("core_raters") >= min_degree)
    )


def _find_core_users(edges: DataFrame, min_degree: int) -> DataFrame:
    """Alternately prune low-degree movies and users until a full sweep removes no users.

    The longer pruning continues, the more sweeps run between convergence checks.
    """
    state = IterationState()
    users = state.advance(_filter_by_min_degree(edges, "user_id", min_degree))
    edges = materialize(_join_users(edges, users, "left_semi"))
    with bipartite(edges) as graph:
        completed_sweeps, previous_count = 0, None
        while materialized_row_count(users) not in (0, previous_count):
            num_sweeps = min(1 + completed_sweeps // 3, _MAX_SWEEPS_PER_JOB)
            completed_sweeps, previous_count = (
                completed_sweeps + num_sweeps,
                materialized_row_count(users),
            )
            for _ in range(num_sweeps):
                users = _prune_users(graph, users, min_degree)
            users = state.advance(users)
    release(edges)
    return users


def _join_users(edges: DataFrame, users: DataFrame, how: str) -> DataFrame:
    return Spread.of(edges, "user_id").join(
        edges, users, how, estimate_num_partitions(edges)
    )


def _prune_users(graph: BipartiteGraph, users: DataFrame, min_degree: int) -> DataFrame:
    movies = _filter_by_min_degree(
        graph.along_edges(users, "user_id"), "movie_id", min_degree
    )
    return _filter_by_min_degree(
        graph.along_edges(movies, "movie_id"), "user_id", min_degree
    )


def _filter_by_min_degree(edges: DataFrame, key: str, min_degree: int) -> DataFrame:
    return edges.groupBy(key).count().filter(col("count") >= min_degree).select(key)
