"""Detect communities of users and movies with far more internal likes than expected by chance.

Movie communities are initialized by clustering the movies' latent factors. Users and movies are
then alternately reassigned to the community where their likes most exceed the expected count, which
never lowers the bipartite modularity (Barber, Phys. Rev. E 76, 2007). Unlike plain label
propagation, this prevents a very popular movie from collapsing all nodes into one community.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    lit,
    struct,
    transform,
)

from reelmetrics.graph.bipartite import BipartiteGraph, bipartite
from reelmetrics.models.clustering import cluster
from reelmetrics.models.factorization import Objective, factorize
from reelmetrics.models.learning import with_unit_length
from reelmetrics.operators.ratings import liked_pairs
from reelmetrics.operators.relational import union_all
from reelmetrics.operators.skew import Spread
from reelmetrics.sources.scratch import (
    IterationState,
    materialize,
    materialize_and_count,
)


def audience_communities(
    ratings: DataFrame, max_communities: int = 48, iterations: int = 2, rank: int = 16
) -> DataFrame:
    """Assign every user and movie with a like to one of at most ``max_communities`` communities.

    Each row includes the node's ``like_count`` and its community's user and movie counts.
    """
    likes, like_count = materialize_and_count(liked_pairs(ratings))
    interactions = likes.withColumn("liked", lit(1.0))
    spreads = Spread.each(likes, "user_id", "movie_id")
    _, factors = factorize(
        interactions, Objective(rank, confidence=10.0), iterations=6, spreads=spreads
    )
    degrees = likes.groupBy("movie_id").agg(count("*").alias("like_count"))
    points = materialize(
        with_unit_length(factors, "factors", rank).join(degrees, "movie_id")
    )
    movies, _ = cluster(
        points, array_to_vector(col("factors")), max_communities, "community_id"
    )

    user_state = IterationState()
    movie_state = IterationState()
    with bipartite(likes, spreads=spreads) as graph:
        users = user_state.advance(
            _assign_communities(graph, movies, "movie_id", "user_id", like_count)
        )
        for _ in range(iterations):
            movies = movie_state.advance(
                _assign_communities(graph, users, "user_id", "movie_id", like_count)
            )
            users = user_state.advance(
                _assign_communities(graph, movies, "movie_id", "user_id", like_count)
            )

    nodes = union_all(
        df.select(
            lit(node_type).alias("node_type"),
            col(f"{node_type}_id").alias("node_id"),
            "community_id",
            "like_count",
        )
        for node_type, df in [("user", users), ("movie", movies)]
    )
    is_user = col("node_type") == "user"
    community_sizes = nodes.groupBy("community_id").agg(
        count_if(is_user).alias("user_count"), count_if(~is_user).alias("movie_count")
    )
    return nodes.join(broadcast(community_sizes), "community_id").select(
        *nodes.columns, "user_count", "movie_count"
    )


def _assign_communities(
    graph: BipartiteGraph,
    fixed_nodes: DataFrame,
    fixed_key: str,
    key: str,
    total_likes: int,
) -> DataFrame:
    """Assign each node on one side to its best community by modularity, given ``fixed_nodes``."""
    shares = fixed_nodes.groupBy("community_id").agg(
        (F.sum("like_count") / total_likes).alias("share")
    )
    modularity_gains = transform(
        "options",
        lambda candidate: struct(
            (candidate.likes - col("like_count") * candidate.share).alias("surplus"),
            candidate.community_id.alias("community_id"),
        ),
    )

    def select_best_community(neighbour_labels: DataFrame) -> DataFrame:
        return (
            neighbour_labels.groupBy(key, "community_id")
            .agg(count("*").alias("likes"))
            .join(broadcast(shares), "community_id")
            .groupBy(key)
            .agg(
                F.sum("likes").alias("like_count"),
                collect_list(struct("community_id", "likes", "share")).alias("options"),
            )
            .select(
                key,
                "like_count",
                array_max(modularity_gains).community_id.alias("community_id"),
            )
        )

    edges = graph.along_edges(fixed_nodes.select(fixed_key, "community_id"), fixed_key)
    return graph.per_node(edges.select(key, "community_id"), key, select_best_community)
