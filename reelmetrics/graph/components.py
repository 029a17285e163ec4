"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Every node merges into the node with the smallest hash in its neighbourhood. Each new hash function
shrinks the graph by a constant factor, so even a long chain converges in a logarithmic number of
iterations. High-degree nodes only take part in aggregations and salted joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from reelmetrics.operators.ratings import drop_null_ids
from reelmetrics.operators.relational import union_all
from reelmetrics.operators.skew import Spread, estimate_num_partitions
from reelmetrics.sources.scratch import (
    IterationState,
    materialize,
    materialized_row_count,
)

# After one step, a hub has the minimum hash of a large neighbourhood. Reusing the hash function for
# a second step merges all its neighbours into it, whereas a new one would merge only half of them.
_STEPS_PER_HASH = 2


def rating_graph_components(ratings: DataFrame) -> DataFrame:
    """Label each linked user and movie with its component's id (smallest movie id) and size.

    Each user is first contracted into their smallest movie id, leaving a movie-only graph.
    """
    edges = drop_null_ids(ratings).select("user_id", "movie_id")
    user_roots = materialize(
        edges.groupBy("user_id").agg(F.min("movie_id").alias("root"))
    )
    num_partitions = estimate_num_partitions(ratings)
    edges_with_root = Spread.of(edges, "user_id").join(
        edges, user_roots, tasks=num_partitions
    )
    roots = find_component_roots(
        edges_with_root.selectExpr("root AS a", "movie_id AS b"), num_partitions
    )

    nodes = union_all(
        [
            user_roots.selectExpr("'user' AS node_type", "user_id AS node_id", "root"),
            edges.select("movie_id")
            .distinct()
            .selectExpr(
                "'movie' AS node_type", "movie_id AS node_id", "movie_id AS root"
            ),
        ]
    )
    members = materialize(_resolve_roots(nodes, roots, Spread.of(user_roots, "root")))
    is_movie = col("node_type") == "movie"
    components = members.groupBy("root").agg(
        F.min(when(is_movie, col("node_id"))).alias("component_id"),
        count_if(~is_movie).alias("user_count"),
        count_if(is_movie).alias("movie_count"),
    )
    root_spread = Spread.of(members, "root")
    return root_spread.join(
        members, components, tasks=estimate_num_partitions(members)
    ).drop("root")


def find_component_roots(
    edges: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return ``node, root`` for undirected edges ``a, b``, with one root per connected component.

    Nodes with only self-loops are omitted. If duplicate edges are rare, pass a ``num_partitions``
    large enough to hash-aggregate them, so that deduplication runs only after the shuffle.
    """
    state = IterationState()
    edges = state.advance(_simplify_edges(edges, num_partitions))
    if not materialized_row_count(edges):
        return edges.toDF("node", "root")
    root_mappings = []
    while materialized_row_count(edges):
        seed = len(root_mappings) // _STEPS_PER_HASH
        root_mappings.append(materialize(_find_min_hash_neighbours(edges, seed)))
        edges = state.advance(
            _contract_edges(
                edges,
                root_mappings[-1],
                num_partitions and estimate_num_partitions(edges),
            )
        )
    roots = root_mappings.pop()
    for root_mapping in reversed(root_mappings):
        roots = _resolve_roots(root_mapping, roots, Spread.of(root_mapping, "root"))
    return roots


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``root`` with the smallest hash among itself and its neighbours."""
    hash_a, hash_b = (xxhash64(lit(seed), endpoint) for endpoint in "ab")
    min_hash_endpoint = when(hash_a < hash_b, col("a")).otherwise(col("b"))
    return (
        edges.withColumn("node", explode(array("a", "b")))
        .groupBy("node")
        .agg(min_by(min_hash_endpoint, least(hash_a, hash_b)).alias("root"))
    )


def _contract_edges(
    edges: DataFrame, root_mapping: DataFrame, num_partitions: int | None
) -> DataFrame:
    """Replace each endpoint with its root and return the remaining edges between roots."""
    joined = edges
    for endpoint, spread in zip("ab", Spread.each(edges, "a", "b")):
        joined = spread.join(
            joined,
            root_mapping.toDF(endpoint, f"root_{endpoint}"),
            tasks=num_partitions,
        )
    return _simplify_edges(joined.selectExpr("root_a AS a", "root_b AS b"))


def _simplify_edges(edges: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    canonical = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return (
        canonical.repartition(num_partitions, "a", "b") if num_partitions else canonical
    ).distinct()


def _resolve_roots(nodes: DataFrame, roots: DataFrame, spread: Spread) -> DataFrame:
    """Replace each ``root`` with the root it was later merged into, if any."""
    return (
        spread.join(
            nodes, roots.selectExpr("node AS root", "root AS later_root"), "left"
        )
        .withColumn("root", coalesce("later_root", "root"))
        .drop("later_root")
    )
