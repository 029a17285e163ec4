"""Compare connected components and k-core with Python references on edge cases and long chains."""

import random
from collections import Counter, defaultdict
from statistics import mean

from reelmetrics.graph.components import rating_graph_components
from reelmetrics.graph.core import core_audience_ratings
from reelmetrics.graph.pagerank import movie_pagerank
from reelmetrics.sources.tables import read_table
from tests.odd_site import build_edge_case_tables
from tests.support import arrow_table, assert_same_rows, rows_of, write_tables


def create_ratings_df(spark, tmp_path, rows):
    return read_table(spark, write_tables(tmp_path, ratings=rows), "ratings")


def drop_null_rows(rows):
    return [row for row in rows_of(arrow_table("ratings", rows)) if None not in row]


def expected_components(rows):
    components = {}
    for user, movie, _ in drop_null_rows(rows):
        endpoints = [("user", user), ("movie", movie)]
        merged = set(endpoints).union(
            *(components.get(endpoint, ()) for endpoint in endpoints)
        )
        components |= dict.fromkeys(merged, merged)
    for node, component in components.items():
        movies = [node_id for node_type, node_id in component if node_type == "movie"]
        yield (*node, min(movies), len(component) - len(movies), len(movies))


def expected_core(rows, min_degree):
    edges, previous_edges = {row[:2] for row in drop_null_rows(rows)}, None
    while edges != previous_edges:
        user_degree, movie_degree = (
            Counter(edge[side] for edge in edges) for side in (0, 1)
        )
        previous_edges = edges
        edges = {
            (u, m)
            for u, m in edges
            if min(user_degree[u], movie_degree[m]) >= min_degree
        }
    overall = defaultdict(list)
    core = defaultdict(list)
    for user, movie, rating in drop_null_rows(rows):
        overall[movie].append(rating)
        if (user, movie) in edges:
            core[movie].append(rating)
    return [
        (movie, movie_degree[movie], mean(core[movie]), mean(overall[movie]))
        for movie in core
    ]


def test_components_with_hubs_isolated_pairs_and_overlapping_ids(
    spark, tmp_path, as_if_huge
):
    rows = build_edge_case_tables()["ratings"] + [
        (1000, 1001, 1.0),
        (1001, 1000, 1.0),
        (1002, None, 1.0),
    ]
    result = rating_graph_components(create_ratings_df(spark, tmp_path, rows))
    assert_same_rows(result, expected_components(rows))


def test_long_chain_is_single_component(spark, tmp_path):
    movies = random.Random(5).sample(range(10_000), 300)
    rows = [
        (user, movies[user + offset], 3.0) for user in range(299) for offset in (0, 1)
    ]
    result = rating_graph_components(create_ratings_df(spark, tmp_path, rows))
    assert_same_rows(result, expected_components(rows))


def test_k_core_matches_reference_on_edge_cases(spark, tmp_path, as_if_huge):
    rows = build_edge_case_tables()["ratings"]
    expected = expected_core(rows, 13)
    assert 0 < len(expected) < len({row[1] for row in rows})
    assert_same_rows(
        core_audience_ratings(create_ratings_df(spark, tmp_path, rows), 13), expected
    )


def test_k_core_pruning_cascades_until_convergence(spark, tmp_path):
    core = [(user, movie, 4.0) for user in (-1, -2) for movie in (0, -1)]
    chain = [(user, user + offset, 1.0) for user in range(30) for offset in (0, 1)]
    result = core_audience_ratings(create_ratings_df(spark, tmp_path, core + chain), 2)
    assert rows_of(result) == [(-1, 2, 4.0, 4.0), (0, 2, 4.0, 3.0)]


def test_pagerank_with_odd_iteration_count(spark, tmp_path):
    rows = [(1, 1, 4.0), (1, 1, 5.0), (1, 2, 4.0), (2, 2, 4.0), (2, 3, 3.9)]
    result = movie_pagerank(create_ratings_df(spark, tmp_path, rows), steps=1)
    assert_same_rows(result, [(1, 1, 0.15 + 0.85 * 0.5), (2, 2, 0.15 + 0.85 * 1.5)])
