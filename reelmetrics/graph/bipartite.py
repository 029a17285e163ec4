"""Message passing along the edges of a bipartite graph."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from reelmetrics import settings
from reelmetrics.operators.skew import SALT_COLUMN, Spread
from reelmetrics.session import run_concurrently
from reelmetrics.sources.scratch import materialized_row_count


class BipartiteGraph:
    """Edges cached once per side, partitioned by that side's key, with hot keys salted.

    Each iteration then shuffles one row per node and never the edges. Cached partitions lost to
    an executor failure are recomputed from the edge table.
    """

    def __init__(self, edges: DataFrame, spreads: dict[str, Spread]):
        self._spreads = spreads
        self._tasks = settings.estimate_task_count(
            edges.sparkSession, materialized_row_count(edges) or edges.count()
        )
        self._copies = {
            key: spread.scatter(edges)
            .repartition(self._tasks, *spread.join_columns)
            .persist()
            for key, spread in spreads.items()
        }
        # AQE only knows a cached DataFrame's partitioning once the cache is materialized.
        run_concurrently(
            edges.sparkSession, lambda df: df.count(), self._copies.values()
        )

    def along_edges(self, nodes: DataFrame, key: str) -> DataFrame:
        """Join the edges to ``nodes``, which must have one row per ``key``."""
        spread = self._spreads[key]
        salted_nodes = spread.replicate(nodes).repartition(
            self._tasks, *spread.join_columns
        )
        return (
            self._copies[key]
            .join(salted_nodes.hint("shuffle_hash"), spread.join_columns)
            .drop(SALT_COLUMN)
        )

    def per_node(
        self, edge_rows: DataFrame, key: str, agg_func: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``agg_func`` to one row per edge. All of its groupings must include ``key``.

        Rows with non-hot keys are shuffled once for all aggregation steps. Rows with hot keys are
        processed separately and aggregated step by step.
        """
        spread = self._spreads[key]
        non_hot_result = agg_func(
            edge_rows.filter(~spread.is_hot()).repartition(self._tasks, key)
        )
        if not spread.hot_hashes:
            return non_hot_result
        return non_hot_result.union(agg_func(edge_rows.filter(spread.is_hot())))

    def release(self) -> None:
        for cached_edges in self._copies.values():
            cached_edges.unpersist()


@contextmanager
def bipartite(
    edges: DataFrame,
    keys: tuple[str, str] = ("user_id", "movie_id"),
    spreads: Sequence[Spread] = (),
) -> Iterator[BipartiteGraph]:
    """Cache a materialized edge table for iteration. Materialize results before the context exits.

    Pass ``spreads`` to reuse precomputed salting for the two keys.
    """
    graph = BipartiteGraph(edges, dict(zip(keys, spreads or Spread.each(edges, *keys))))
    try:
        yield graph
    finally:
        graph.release()
