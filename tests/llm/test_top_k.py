import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import count_distinct

from reelmetrics.llm import queries, top_k
from tests.llm import corpora
from tests.support import assert_same_rows, get_executed_plan

EDGE_CASE_EMBEDDINGS = [
    (0, [1.0, -0.0004]),
    (0, [1.0, -0.0004]),
    (100, [0.0, 0.0]),
    (-100, [0.5]),
    (200, None),
    (300, [math.nan, 1.0]),
    (400, []),
    (1, [math.inf, 1.0]),
    (2, [None, 1.0]),
    (3, [-1.0, 2.0, 7.0]),
    (3, [900.0, 2.0]),
    (500, [999_999.0, 0.001]),
    (5, [999_999.0, 0.003]),
    (4, [0.0, 0.0, 0.0, 1e30]),
    (None, [1.0, 1.0]),
]


def write_embeddings(data_dir, rows: list[tuple]) -> str:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return corpora.write(
        data_dir, "embeddings", table.append_column("vector", table["vec_id"])
    )


def brute_force_top_k(rows: list[tuple]) -> list[tuple]:
    vectors = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    results = []
    for query_id, query in vectors:
        if query_id % 100 == 0:
            scored = [
                (-sum(map(int.__mul__, query, v)), i)
                for i, v in vectors
                if i != query_id
            ]
            results += [
                (query_id, rank, i, -s)
                for rank, (s, i) in enumerate(sorted(scored)[:10], 1)
            ]
    return results


def test_nearest_embeddings_match_reference_sql(spark, small_dir):
    result = queries.nearest_embeddings(spark, small_dir)
    assert_same_rows(
        result, corpora.sql(small_dir, "embeddings", queries.NEAREST_EMBEDDINGS_SQL)
    )
    assert "Broadcast" not in get_executed_plan(result)


@pytest.mark.parametrize(
    "rows",
    [
        EDGE_CASE_EMBEDDINGS,
        EDGE_CASE_EMBEDDINGS[:1],
        EDGE_CASE_EMBEDDINGS[6:7],
        EDGE_CASE_EMBEDDINGS[-4:],
        [],
    ],
)
def test_edge_case_vectors_match_brute_force(spark, tmp_path, rows):
    result = queries.nearest_embeddings(spark, write_embeddings(tmp_path, rows))
    assert_same_rows(result, brute_force_top_k(rows))


def test_large_magnitude_vectors_are_scored_exactly(spark, tmp_path, in_small_pieces):
    rng = np.random.default_rng(2)
    rows = [(n * 10, rng.integers(-3, 4, 2).tolist()) for n in range(90)]
    rows += [(1, [2.0**21, 0.5]), (1000, [-(2.0**21), 1 / 1024])]
    # The large dot product terms either cancel out or give a score too low for the top k.
    rows += [
        (1100, [1.0, 1 / 1024, 2.0**100, 2.0**100]),
        (2, [5.0, 3 / 1024, 2.0**99, -(2.0**99)]),
    ]
    rows += [(3, [0.0, -1 / 4096, -(2.0**100)])]
    expected = brute_force_top_k(rows)
    assert (1100, 2, 2, 5 * 2**20 + 3) in expected
    assert_same_rows(
        queries.nearest_embeddings(spark, write_embeddings(tmp_path, rows)), expected
    )


@pytest.mark.parametrize("component", [1e30, -1e30])
def test_raises_when_top_k_score_overflows_int64(spark, tmp_path, component):
    data_dir = write_embeddings(tmp_path, [(0, [1.0]), (4, [component, 0.0])])
    with pytest.raises(Exception, match="query 0 does not fit 64 bits"):
        queries.nearest_embeddings(spark, data_dir).collect()


def test_breaks_ties_across_shards_by_smallest_id(spark, tmp_path, in_small_pieces):
    rng = np.random.default_rng(0)
    rows = [
        (int(n) * 10, rng.integers(-1, 2, 4).tolist()) for n in rng.permutation(900)
    ]
    result = queries.nearest_embeddings(spark, write_embeddings(tmp_path, rows))
    assert_same_rows(result, brute_force_top_k(rows))


def test_prunes_blocks_with_upper_bound_below_kth_score():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.integers(-500, 500, (50, 16)), 64, axis=0)
    vectors += rng.integers(-9, 9, vectors.shape)
    documents = pa.record_batch(
        {"vec_id": np.arange(len(vectors)), "vector": list(vectors)}
    )
    shard = top_k.Shard(*(column[0] for column in top_k._index_shard(documents)))
    _, row_indices, _ = shard.search(np.array([-1]), vectors[700:701], 10)
    assert (
        row_indices.tolist()
        == np.argsort(-(vectors @ vectors[700]), kind="stable")[:10].tolist()
    )
    assert shard.blocks_scored < 10 < len(shard.maxima)


def test_prunes_later_shards_using_running_top_k_scores():
    query_batch = pa.record_batch({"vec_id": [-1], "vector": [[1]], "query": [0]})
    top_scores = np.full((1, 3), top_k._NO_SCORE)

    def search_shard(*weights: int) -> tuple[list[int], int]:
        documents = {
            "vec_id": range(len(weights)),
            "vector": [[weight] for weight in weights],
        }
        shard = top_k.Shard(
            *(column[0] for column in top_k._index_shard(pa.record_batch(documents)))
        )
        (matches,) = shard.search_all(query_batch, top_scores)
        return matches["score"].to_pylist(), shard.blocks_scored

    assert search_shard(9, 5) == ([9, 5], 1)
    assert search_shard(1, 7) == ([7, 1], 1)
    assert search_shard(4, 3) == ([], 0)
    assert search_shard(4, 5) == ([5], 1)
    assert top_scores.tolist() == [[5, 7, 9]]


def test_grid_columns_scale_with_query_batch_count(
    spark, tmp_path, in_small_pieces, monkeypatch
):
    monkeypatch.setattr(top_k, "_BATCHES_PER_COLUMN", 2)
    shards, batches = (
        top_k._materialize_with_ids(spark.range(size)) for size in (3, 200)
    )
    batch_counts = (
        top_k._cross_join_on_grid(shards, batches)
        .groupBy("column")
        .agg(count_distinct("batch"))
    )
    assert max(count for _, count in batch_counts.collect()) < 10

    rng = np.random.default_rng(1)
    rows = [
        (int(n) * 100, rng.integers(-1, 2, 4).tolist()) for n in rng.permutation(400)
    ]
    result = queries.nearest_embeddings(spark, write_embeddings(tmp_path, rows))
    assert_same_rows(result, brute_force_top_k(rows))
