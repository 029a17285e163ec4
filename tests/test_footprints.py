"""Tests for shuffle size, storage and task size of the large jobs. All ratings are synthetic."""

import re
from pathlib import Path

import numpy as np
import pytest

from reelmetrics import settings
from reelmetrics.graph.bipartite import bipartite
from reelmetrics.models import communities, segments
from reelmetrics.operators import pair_tallies
from reelmetrics.queries import similarity
from reelmetrics.queries.registry import QUERIES
from reelmetrics.sources.scratch import IterationState, materialize, tracked_tables
from reelmetrics.sources.tables import read_tables
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    rows_of,
    sql,
    write_tables,
)


def random_ratings(
    num_users: int, num_movies: int, ratings_per_user: int
) -> list[tuple]:
    rng = np.random.default_rng(3)
    return [
        (user, int(movie), int(rng.integers(1, 11)) / 2)
        for user in range(num_users)
        for movie in rng.choice(num_movies, ratings_per_user, replace=False)
    ]


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory) -> str:
    """Write 60,000 ratings: 300 users each rate 200 of 4000 movies, giving six million pairs."""
    return write_tables(
        tmp_path_factory.mktemp("busy"), ratings=random_ratings(300, 4000, 200)
    )


def run_and_measure_shuffle(
    spark, query_name: str, data_dir: str
) -> tuple[list[tuple], int]:
    """Run a query and return its rows and the total size in bytes of the shuffle files it wrote."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    before = list_shuffle_files()
    result = QUERIES[query_name](spark, data_dir)
    rows = rows_of(result)
    return rows, sum(
        spark._jvm.java.io.File(str(path)).length()
        for path in list_shuffle_files() - before
    )


def test_similar_movies_shuffle_size_is_bounded(spark, busy_dir):
    rows, shuffle_bytes = run_and_measure_shuffle(spark, "similar_movies", busy_dir)
    assert_same_rows(rows, sql(busy_dir, similarity.SIMILAR_MOVIES_SQL))
    assert shuffle_bytes < 6_000_000


def test_similar_movies_supports_full_int64_id_range(spark, tmp_path):
    ids = [-(2**63), -1, 0, 7, 2**40, 2**63 - 1]
    ratings = [
        (user, ids[movie], rating) for user, movie, rating in random_ratings(20, 6, 4)
    ]
    data_dir = write_tables(tmp_path, ratings=ratings)
    expected = sql(data_dir, similarity.SIMILAR_MOVIES_SQL)
    assert expected.num_rows > 20
    assert_same_rows(similarity.similar_movies(spark, data_dir), expected)


@pytest.fixture(scope="module")
def dense_dir(tmp_path_factory) -> str:
    """Write 40,000 ratings plus 200 duplicates: 400 users each rate 100 of 200 movies."""
    ratings = random_ratings(400, 200, 100)
    movies = [
        (movie, "Title", ["Drama|War", "Noir|Drama"][movie % 2]) for movie in range(200)
    ]
    tags = [(user, movie, f"word{user % 30}") for user, movie, _ in ratings[::40]]
    data_dir = tmp_path_factory.mktemp("dense")
    return write_tables(
        data_dir, ratings=ratings + ratings[:200], movies=movies, movie_tags=tags
    )


@pytest.fixture
def small_tasks(monkeypatch):
    """Limit each task to hashing 8000 rows, so one pass over the dense ratings takes six tasks."""
    monkeypatch.setattr(settings, "_MOST_ROWS_PER_TASK", 8000)


def test_candidates_are_aggregated_in_bounded_partitions(spark, dense_dir, small_tasks):
    result = similarity.neighbour_recommendations(spark, dense_dir)
    assert result.rdd.getNumPartitions() == 30
    assert_same_rows(result, sql(dense_dir, similarity.NEIGHBOUR_RECOMMENDATIONS_SQL))


def test_duplicate_detection_avoids_map_side_aggregation(spark, dense_dir, small_tasks):
    result = QUERIES["repeated_ratings"](spark, dense_dir)
    assert "Aggregate" not in get_executed_plan(result).partition("Exchange")[2]
    assert result.rdd.getNumPartitions() == 21 and result.count() == 200


def test_genre_shares_are_computed_in_bounded_partitions(spark, dense_dir, small_tasks):
    genre_ids = spark.sql(
        "VALUES ('Drama', 1L), ('Noir', 2L), ('War', 3L) AS t (genre, number)"
    )
    shares = segments._genre_shares(
        *read_tables(spark, dense_dir, "ratings", "movies"), genre_ids
    )
    assert shares.rdd.getNumPartitions() == 16
    assert (
        rows_of(shares.selectExpr("movie_count", "shares[0].share"))
        == [(100, 0.5)] * 400
    )


def test_edges_are_deduplicated_in_bounded_partitions(
    spark, dense_dir, small_tasks, monkeypatch
):
    file_counts = []
    original_advance = IterationState.advance

    def spy_advance(state, df):
        materialized = original_advance(state, df)
        file_counts.append(len(materialized.inputFiles()))
        return materialized

    monkeypatch.setattr(IterationState, "advance", spy_advance)
    result = QUERIES["rating_graph_components"](spark, dense_dir)
    assert file_counts[0] == 6 and {row[2:] for row in rows_of(result)} == {
        (0, 400, 200)
    }


def test_bias_shuffle_excludes_key_and_count(spark, tmp_path):
    data_dir = write_tables(tmp_path, ratings=random_ratings(20_000, 20_000, 2))
    rows, shuffle_bytes = run_and_measure_shuffle(
        spark, "bias_adjusted_ratings", data_dir
    )
    assert sum(row[2] for row in rows) == 2 * 40_000 and shuffle_bytes < 130 * 40_000


def test_k_core_starts_from_bounded_partitions(spark, dense_dir, small_tasks):
    with tracked_tables() as tables:
        result = QUERIES["core_audience_ratings"](spark, dense_dir)
    assert len(tables[0].inputFiles()) == 6 and result.count() == 200


def test_more_pair_buckets_do_not_increase_shuffle_size(spark, busy_dir, monkeypatch):
    (ratings,) = read_tables(spark, busy_dir, "ratings")
    movie_lists = (
        ratings.groupBy("user_id")
        .agg({"movie_id": "collect_list"})
        .toDF("salt", "items")
    )
    columns = (
        "sort_array(items) AS items",
        "array_repeat(5, size(items)) AS needs",
        "1L AS copies",
    )
    baskets = materialize(movie_lists.selectExpr("salt", *columns))
    # Shuffle files are only guaranteed to exist for measurement while the result is referenced.
    monkeypatch.setitem(
        QUERIES, "tallies", lambda *_: pair_tallies.count_item_pairs(baskets, 6e6)
    )
    baseline_rows, baseline_bytes = run_and_measure_shuffle(spark, "tallies", busy_dir)
    monkeypatch.setattr(pair_tallies, "_PAIRS_PER_BUCKET", 2**16)
    rows, shuffle_bytes = run_and_measure_shuffle(spark, "tallies", busy_dir)
    assert (
        baseline_rows
        and rows == baseline_rows
        and shuffle_bytes < 1.05 * baseline_bytes
    )


def test_community_assignment_shuffles_likes_once(spark):
    pairs = "(1L, 7L), (1L, 8L), (2L, 8L), (2L, 9L), (3L, 9L)"
    likes = materialize(spark.sql(f"VALUES {pairs} AS t (user_id, movie_id)"))
    labels = "(7L, 1L, 0), (8L, 2L, 0), (9L, 2L, 1)"
    movies = materialize(
        spark.sql(f"VALUES {labels} AS t (movie_id, like_count, community_id)")
    )
    with bipartite(likes) as graph:
        assignments = communities._assign_communities(
            graph, movies, "movie_id", "user_id", 5
        )
        assert (
            get_executed_plan(assignments).count("Exchange hashpartitioning(user_id")
            == 1
        )
        assert rows_of(assignments) == [(1, 2, 0), (2, 2, 1), (3, 1, 1)]
