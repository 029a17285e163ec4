"""Validate models against held-out data, known synthetic structure or a closed-form solution."""

import itertools
import random

import numpy as np
import pandas as pd
import pytest
from reelmetrics.models import (
    communities,
    embeddings,
    segments,
    tag_classifiers,
    tag_effects,
    topics,
)
from reelmetrics.queries.similarity import NEIGHBOUR_RECOMMENDATIONS_SQL
from reelmetrics.queries.sql_parts import (
    RATINGS_WITH_IDS,
    MOVIE_STATS,
    DISTINCT_MOVIE_TAGS,
)
from reelmetrics.sources.tables import read_table, read_tables
from tests.support import assert_same_rows, rows_of, sql, table, write_tables

USER_MOVIE_RATINGS_SQL = f"SELECT user_id, movie_id, avg(rating) AS rating FROM {RATINGS_WITH_IDS} GROUP BY ALL"


def query_to_pandas(data_dir: str, query: str) -> pd.DataFrame:
    return sql(data_dir, query).to_pandas()


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


@pytest.fixture(scope="module")
def camps_dir(tmp_path_factory) -> str:
    """Write three user clusters with their own movies and tags; ``id // 100`` is the cluster ID.

    Every user likes movie 999. The last three movies of each cluster have tags but no ratings.
    """
    rng = random.Random(4)
    ratings = [(None, 1, 5.0), (1, None, 5.0)]
    tags = [(1, None, "lost")]
    for cluster_id in range(3):
        movies = range(cluster_id * 100, cluster_id * 100 + 23)
        for user in range(cluster_id * 100, cluster_id * 100 + 60):
            ratings += [
                (user, movie, 4.5) for movie in [999, 999, *rng.sample(movies[:20], 12)]
            ]
        for movie in movies:
            tags += [
                (None, movie, f"camp{cluster_id} word{n}")
                for n in rng.sample(range(8), 5)
            ]
            tags += [(1, movie, tag) for tag in ("", " ", "unknown")]
    return write_tables(
        tmp_path_factory.mktemp("camps"), ratings=ratings, movie_tags=tags
    )


def test_user_vector_stores_only_rated_genres(spark, monkeypatch):
    captured_vectors = []
    original_cluster = segments.cluster

    def spy_cluster(points, vector_col, *args, **kwargs):
        captured_vectors.extend(row[0] for row in points.select(vector_col).collect())
        return original_cluster(points, vector_col, *args, **kwargs)

    monkeypatch.setattr(segments, "cluster", spy_cluster)
    genres = ["".join(letters) for letters in itertools.permutations("comedy")]
    movies = [
        (movie_id, "Title", f"Drama|{genre}") for movie_id, genre in enumerate(genres)
    ]
    ratings = table(
        spark, "ratings", [(user, user % 2 * 719, 3.0) for user in range(10)]
    )
    result = segments.taste_segments(
        ratings, table(spark, "movies", movies), 2, min_movies=1
    )
    assert [vector.values.tolist() for vector in captured_vectors] == [[0.5, 0.5]] * 10
    expected = [(5, genre, 0.5) for genre in ("Drama", "Drama", "comedy", "ydemoc")]
    assert_same_rows(result.mixes.drop("segment"), expected)


def test_predicted_genres_come_from_training_movies_only(spark):
    genres = {
        1: "War",
        2: "Drama",
        3: "Drama|Unknown",
        -5: "Noir",
        6: "Unknown",
        7: "|",
        8: "",
    }
    tag_map = {
        1: "tanks",
        2: "tears",
        3: "tears",
        -5: "tanks",
        6: "tanks",
        7: "new",
        8: "",
        9: "x",
    }
    movies = table(
        spark, "movies", [(movie, "T", genre) for movie, genre in genres.items()]
    )
    tags = table(
        spark, "movie_tags", [(None, movie, tag) for movie, tag in tag_map.items()]
    )
    assert rows_of(tag_classifiers.predict_missing_genres(movies, tags)) == [
        (-5, "held_out", "War"),
        (6, "missing", "War"),
        (7, "missing", "Drama"),
    ]
    untrained = tag_classifiers.predict_missing_genres(
        movies.where("movie_id = -5"), tags
    )
    assert rows_of(untrained) == [(-5, "held_out", None)]


def closed_form_effects(data_dir: str) -> list[tuple]:
    rated = query_to_pandas(
        data_dir, f"FROM {DISTINCT_MOVIE_TAGS} JOIN {MOVIE_STATS} USING (movie_id)"
    )
    has_tag = pd.crosstab(rated.movie_id, rated.tag)
    has_tag = has_tag.loc[:, has_tag.sum() >= 10]
    design = np.column_stack([np.ones(len(has_tag)), has_tag])
    penalty = np.diag([0] + [10] * has_tag.shape[1])
    targets = rated.groupby("movie_id").mean_rating.first()
    intercept, *coefs = np.linalg.solve(design.T @ design + penalty, design.T @ targets)
    return [
        (tag, has_tag[tag].sum(), intercept, intercept + coef)
        for tag, coef in zip(has_tag, coefs)
    ]


@pytest.mark.parametrize("max_direct_tags", [2000, 0], ids=["direct", "iterative"])
def test_tag_effects_match_closed_form_ridge_solution(spark, odd_dir, max_direct_tags):
    tables = read_tables(spark, odd_dir, "movie_tags", "ratings")
    result = tag_effects.tag_rating_effects(*tables, max_direct_tags=max_direct_tags)
    assert_same_rows(result, closed_form_effects(odd_dir))


def test_topics_recover_cluster_vocabularies(spark, camps_dir):
    placeholder_tags = table(spark, "movie_tags", [(1, 900, "unknown"), (1, 900, " ")])
    tags = read_table(spark, camps_dir, "movie_tags").union(placeholder_tags)
    result = topics.tag_topics(tags, count=3)
    mixtures = result.mixes.toPandas()
    assert len(mixtures) == 70 * 3 and (mixtures.weight >= 0).all()
    assert np.allclose(mixtures.groupby("movie_id").weight.sum(), 1)
    mixtures = mixtures[mixtures.movie_id != 900]
    for top_topic in mixtures.loc[
        mixtures.groupby("movie_id").weight.idxmax()
    ].itertuples():
        assert top_topic.topic_tags.count(f"camp{top_topic.movie_id // 100}") == 5


def test_embeddings_group_rated_and_unrated_movies_by_cluster(
    spark, camps_dir, as_if_huge
):
    tables = read_tables(spark, camps_dir, "ratings", "movie_tags")
    result = (
        embeddings.movie_embeddings(*tables, rank=6).where("movie_id != 999").toPandas()
    )
    vectors = np.stack(result.embedding)
    cluster_ids = result.movie_id.values // 100
    assert len(result) == 69 and (result.rater_count == 0).sum() == 9
    assert np.allclose(np.linalg.norm(vectors, axis=1), 1, atol=1e-5)
    cosines = (vectors @ vectors.T - 2 * np.eye(len(result)))[:, result.rater_count > 0]
    assert (
        cluster_ids[result.rater_count > 0][cosines.argmax(axis=1)] == cluster_ids
    ).all()


def test_universally_liked_movie_does_not_merge_communities(
    spark, camps_dir, as_if_huge
):
    result = communities.audience_communities(
        read_table(spark, camps_dir, "ratings"), 6, rank=4
    )
    nodes = result.toPandas()
    assert len(nodes) == 180 + 61
    sizes = nodes.groupby("community_id").node_id.transform("size")
    assert (nodes.user_count + nodes.movie_count == sizes).all()
    members = nodes[nodes.node_id != 999]
    assert ((members.node_id // 100).groupby(members.community_id).nunique() == 1).all()
