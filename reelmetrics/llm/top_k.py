"""Exact top-k inner product search by block-max pruning (Mallia, Suel and Tonellotto, SIGIR 2024).

Vectors are treated as documents and their components as term weights. Each block of consecutive ids
stores the min and max weight of every term, which give an upper bound on its documents' scores. A
query visits blocks in descending order of that bound, scores them using their forward indexes, and
stops once a bound falls below its k-th best score.

Blocks are packed into shards and queries into batches, both of bounded size. A shuffle join pairs
every batch with every shard, and the per-shard top-k results are merged. Within a task, each
query's top scores carry over between shards, so later shards can prune from their first block.
Nothing is broadcast.

Wide vectors, whose norm is too large for 64-bit arithmetic, go into separate shards and batches and
are scored exhaustively with arbitrary-precision integers.
"""

import heapq
import itertools
import math
import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    format_string,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sequence,
    transform,
    when,
    xxhash64,
)

from reelmetrics import settings
from reelmetrics.llm import workers
from reelmetrics.llm.blocks import LARGE_ROWS
from reelmetrics.llm.documents import materialize_and_clean_shuffles
from reelmetrics.operators.relational import top_per_group
from reelmetrics.sources.scratch import materialized_row_count

BLOCK_SIZE = 32
_QUERIES_AT_ONCE = 512
# A sort-merge join buffers all batches of a join key in memory, so limit each key to about this many.
_BATCHES_PER_COLUMN = 16
_NO_SCORE = np.iinfo(np.int64).min
_FOUND = pa.schema(
    {name: pa.int64() for name in ("query", "query_id", "vec_id", "score")}
)
_OVERFLOW = "A score in the list of query %s does not fit 64 bits."
# Below this squared norm, neither scores nor block upper bounds overflow 64 bits.
_LARGEST_SQUARED_LENGTH = 2.0**60


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id, vector, wide``, quantizing each ``embedding`` value x to floor(scale * x).

    If the scaled norm exceeds 2^30, the vector is stored in ``wide`` as integer-valued doubles and
    ``vector`` is null. Rows with a null id, a null embedding, or a null or non-finite component are
    dropped.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    # Spark orders NaN above infinity.
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    is_wide = squared_norm > _LARGEST_SQUARED_LENGTH
    # Spark's floor saturates at the max long value; doubles of 2^53 and above are already integers.
    wide = transform(scaled, lambda x: when(F.abs(x) < 2.0**53, floor(x)).otherwise(x))
    return embeddings.filter(col("vec_id").isNotNull() & is_finite).select(
        col("vec_id").cast("long"),
        when(~is_wide, transform(scaled, lambda x: floor(x))).alias("vector"),
        when(is_wide, wide).alias("wide"),
    )


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top ``k`` inner products.

    Both inputs must be in the format returned by :func:`quantize_embeddings`. Ties are broken by
    the smaller id. Candidates with the query's own id are excluded, but neither input is
    deduplicated. Shorter vectors are zero-padded. The job fails if an output score overflows 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    sorted_df = candidates.select("vec_id", "vector", "wide").sort("vec_id")
    shards = _materialize_with_ids(
        workers.map_chunks(sorted_df, _build_shards, "documents binary, blocks binary")
    )
    query_key = monotonically_increasing_id().alias("query")
    batches = _materialize_with_ids(
        workers.map_chunks(
            queries.select("vec_id", "vector", "wide", query_key),
            lambda chunk: [
                [
                    workers.pack_rows(part)
                    for part in _split_wide_vectors(chunk)
                    if len(part)
                ]
            ],
            "queries binary",
        )
    )

    def search_partition(
        joined_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in joined_batches for row in batch.to_pylist())
        for _, column_rows in itertools.groupby(rows, lambda row: row["column"]):
            top_scores = {}
            for row in column_rows:
                query_batch = workers.unpack_rows(row["queries"])
                if row["blocks"] is None or "wide" in query_batch.schema.names:
                    yield _search_wide(
                        query_batch, workers.unpack_rows(row["documents"]), k
                    )
                    continue
                scores = top_scores.setdefault(
                    row["batch"], np.full((len(query_batch), k), _NO_SCORE)
                )
                yield from Shard(row["documents"], row["blocks"]).search_all(
                    query_batch, scores
                )

    shard_results = (
        _cross_join_on_grid(shards, batches)
        .select("column", "batch", "documents", "blocks", "queries")
        .mapInArrow(
            search_partition, "query long, query_id long, vec_id long, score long"
        )
    )
    top_results = top_per_group(
        shard_results, "query", [desc("score"), "vec_id"], k, "rank"
    )
    score = coalesce("score", raise_error(format_string(_OVERFLOW, "query_id")))
    return top_results.select("query_id", "rank", "vec_id", score.alias("score"))


class Shard:
    """Consecutive blocks with their ids, forward indexes and per-term min and max weights."""

    def __init__(self, documents: bytes, blocks: bytes):
        documents = workers.unpack_rows(documents)
        blocks = workers.unpack_rows(blocks)
        self.ids = documents["vec_id"].to_numpy()
        self.forward = _to_matrix(documents["vector"])
        self.maxima = _to_matrix(blocks["maxima"])
        self.minima = _to_matrix(blocks["minima"])
        self.blocks_scored = 0

    def search_all(
        self, queries: pa.RecordBatch, top_scores: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield ``query, query_id, vec_id, score`` for each query's top-k candidates in this shard.

        ``top_scores`` holds each query's k best scores so far, ascending, and is updated in place.
        """
        k = top_scores.shape[1]
        for start in range(0, queries.num_rows, _QUERIES_AT_ONCE):
            chunk = queries.slice(start, _QUERIES_AT_ONCE)
            running_scores = top_scores[start : start + _QUERIES_AT_ONCE]
            weights = _to_matrix(chunk["vector"], self.forward.shape[1])
            query_idx, row, score = self.search(
                chunk["vec_id"].to_numpy(), weights, k, running_scores[:, :1]
            )
            shard_scores = np.full_like(running_scores, _NO_SCORE)
            shard_scores[query_idx, _rank_within_query(query_idx)] = score
            running_scores[:] = np.sort(np.hstack([running_scores, shard_scores]))[
                :, k:
            ]
            columns = [
                chunk["query"].take(query_idx),
                chunk["vec_id"].take(query_idx),
                self.ids[row],
                score,
            ]
            yield pa.record_batch(columns, names=_FOUND.names)

    def search(
        self,
        query_ids: np.ndarray,
        weights: np.ndarray,
        k: int,
        min_score: np.ndarray | int = _NO_SCORE,
    ) -> np.ndarray:
        """Return each query's top ``k`` results as three arrays: query index, row index and score.

        Each query visits blocks in descending order of upper bound, in rounds that double in size.
        Within a round, a block is scored once for all queries that reach it. Scores below a query's
        ``min_score`` are discarded.
        """
        upper_bounds = _inner_products(weights.clip(min=0), self.maxima)
        upper_bounds += _inner_products(weights.clip(max=0), self.minima)
        block_ranks = np.argsort(np.argsort(-upper_bounds, kind="stable"))
        block_rounds = np.log2(block_ranks + 1).astype(int)
        top_results = np.empty((3, 0), np.int64)
        kth_score = np.full((len(weights), 1), min_score)
        for round_idx in itertools.count():
            # Don't prune a block that can only tie: it may contain a smaller id.
            should_score = (block_rounds == round_idx) & (upper_bounds >= kth_score)
            if not should_score.any():
                return top_results
            self.blocks_scored += np.count_nonzero(should_score)
            candidates = [top_results]
            for block in np.flatnonzero(should_score.any(axis=0)):
                active_queries = np.flatnonzero(should_score[:, block])
                rows = slice(block * BLOCK_SIZE, (block + 1) * BLOCK_SIZE)
                scores = _inner_products(weights[active_queries], self.forward[rows])
                is_not_self = self.ids[rows] != query_ids[active_queries, None]
                query_idx, row = np.nonzero(
                    (scores >= kth_score[active_queries]) & is_not_self
                )
                candidates.append(
                    [
                        active_queries[query_idx],
                        rows.start + row,
                        scores[query_idx, row],
                    ]
                )
            query_idx, row, score = results = np.concatenate(candidates, axis=1)
            # Rows are sorted by id, so the row index breaks ties by id.
            results = results[:, np.lexsort((row, -score, query_idx))]
            rank = _rank_within_query(results[0])
            top_results, (query_idx, _, score) = (
                results[:, rank < k],
                results[:, rank == k - 1],
            )
            kth_score[query_idx, 0] = score


def _search_wide(
    queries: pa.RecordBatch, documents: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    """Return each query's top ``k`` documents using arbitrary-precision arithmetic.

    A score above the int64 range would rank first, so it raises immediately. A score below the
    range becomes null and ranks last, since results from other shards may still displace it.
    """
    candidates = list(_iter_integer_vectors(documents))
    results = []
    for query_key, (query_id, weights) in zip(
        queries["query"].to_pylist(), _iter_integer_vectors(queries)
    ):
        neg_scores = (
            (-sum(map(operator.mul, weights, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        for neg_score, vec_id in heapq.nsmallest(k, neg_scores):
            if -neg_score >= 2**63:
                raise OverflowError(_OVERFLOW % query_id)
            results.append(
                (
                    query_key,
                    query_id,
                    vec_id,
                    -neg_score if neg_score <= 2**63 else None,
                )
            )
    return pa.RecordBatch.from_struct_array(pa.array(results, pa.struct(_FOUND)))


def _iter_integer_vectors(batch: pa.RecordBatch) -> Iterator[tuple[int, list[int]]]:
    vectors = batch["wide" if "wide" in batch.schema.names else "vector"]
    return zip(
        batch["vec_id"].to_pylist(),
        (list(map(int, vector.as_py())) for vector in vectors),
    )


def _rank_within_query(query_indices: np.ndarray) -> np.ndarray:
    """Return each result's zero-based rank within its query. The input must be sorted by query."""
    return np.arange(len(query_indices)) - np.searchsorted(query_indices, query_indices)


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products of rows, using the faster float64 when it is exact."""
    upper_bound = (
        int(np.abs(left).max(initial=0))
        * int(np.abs(right).max(initial=0))
        * left.shape[1]
    )
    dtype = np.float64 if upper_bound < 2**53 else np.int64
    return (left.astype(dtype) @ right.astype(dtype).T).astype(np.int64)


def _split_wide_vectors(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split a batch into ``vector`` rows and ``wide`` rows, dropping the unused column from each."""
    return (
        batch.filter(batch["vector"].is_valid()).drop_columns("wide"),
        batch.filter(batch["wide"].is_valid()).drop_columns("vector"),
    )


def _build_shards(documents: pa.RecordBatch) -> list:
    """Build an indexed shard for regular vectors and an unindexed shard for wide vectors."""
    regular, wide = _split_wide_vectors(documents)
    packed, blocks = _index_shard(regular) if len(regular) else ([], [])
    return (
        [[*packed, workers.pack_rows(wide)], [*blocks, None]]
        if len(wide)
        else [packed, blocks]
    )


def _index_shard(documents: pa.RecordBatch) -> list:
    forward_index = _to_matrix(documents["vector"])
    block_starts = np.arange(0, len(forward_index), BLOCK_SIZE)
    block_stats = {
        name: pa.array(
            list(ufunc.reduceat(forward_index, block_starts)), pa.list_(pa.int64())
        )
        for name, ufunc in (("maxima", np.maximum), ("minima", np.minimum))
    }
    return [
        [workers.pack_rows(documents)],
        [workers.pack_rows(pa.record_batch(block_stats))],
    ]


def _to_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``width``."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _materialize_with_ids(packed: DataFrame) -> DataFrame:
    return materialize_and_clean_shuffles(
        packed.withColumn("number", monotonically_increasing_id()), LARGE_ROWS
    )


def _cross_join_on_grid(shards: DataFrame, batches: DataFrame) -> DataFrame:
    """Cross join shards with query batches, partitioning the work over a grid of tasks.

    Each shard is replicated across one grid row and each batch across one grid column, so the
    replication factor is about the square root of the task count. If a column would hold too many
    batches, more columns are added and each task processes several in sequence.
    """
    shard_count = max(1, materialized_row_count(shards))
    batch_count = max(1, materialized_row_count(batches))
    task_count = min(
        shard_count * batch_count, settings.shuffle_partitions(shards.sparkSession)
    )
    grid_columns = max(
        1, min(task_count, round(math.sqrt(task_count * batch_count / shard_count)))
    )
    grid_columns = max(grid_columns, math.ceil(batch_count / _BATCHES_PER_COLUMN))
    grid_rows = math.ceil(task_count / grid_columns)

    def hash_to_bucket(count: int) -> Column:
        return pmod(xxhash64("number"), count)

    def explode_buckets(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1).cast("long")))

    replicated = [
        shards.withColumns(
            {"row": hash_to_bucket(grid_rows), "column": explode_buckets(grid_columns)}
        ),
        batches.withColumns(
            {
                "row": explode_buckets(grid_rows),
                "column": hash_to_bucket(grid_columns),
                "batch": col("number"),
            }
        ),
    ]
    left, right = (
        df.repartition(task_count, "row", "column").hint("merge") for df in replicated
    )
    return left.join(right, ["row", "column"])
