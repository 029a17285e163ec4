"""End-to-end job tests on tiny datasets, with expected results computed by hand, not with SQL."""

import pytest

from reelmetrics.queries.registry import QUERIES
from tests.support import assert_same_rows, write_tables

# Mean ratings: 4 for movie 1, 2 for movie 2, and 3 for movie 3, which is not in the catalog.
SAMPLE_TABLES = {
    "movies": [
        (1, "B (1990)", "War|War|Noir"),
        (1, "A (1994) ", "War"),
        (2, "C", "Noir|war"),
    ],
    "ratings": [
        (1, 1, 5.0),
        (1, 1, 4.0),
        (1, 2, 2.0),
        (2, 1, 3.0),
        (2, None, 1.0),
        (None, 3, 3.0),
    ],
    "movie_tags": [
        *[(1, 1, "calm"), (2, 1, "long"), (2, 1, "long"), (1, 1, "")],
        *[(3, 2, "long"), (1, 2, " "), (1, None, "lost"), (1, 4, "new")],
    ],
    "ratings_raw": [
        ("1", "1", "5"),
        ("1", "1", "5.0"),
        ("1", "1", "0.5"),
        ("1", "1", "9"),
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](spark, write_tables(tmp_path, **tables))


def test_quartiles_are_interpolated(run):
    rating_values = [1.0] * 4 + [3.0] * 8 + [5.0] * 4
    ratings = [(1, 1, rating) for rating in rating_values] + [(1, 2, 3.0)] * 14
    spread_df = run("movie_rating_spread", ratings=ratings)
    assert_same_rows(spread_df, [(1, 16, 2.5, 3.0, 3.5, (32 / 15) ** 0.5, 0.25, 0.25)])


def test_campaign_requires_at_least_20_percent_single_movie_raters(run):
    organic = [(user, movie, 2.0) for user in range(12) for movie in (1, 2)] + [
        (30, 2, 2.0)
    ]
    suspect = [
        (20, 1, 5.0),
        (20, 1, 1.0),
        (21, 1, 5.0),
        (22, 1, 5.0),
        (23, 2, 5.0),
        (24, 2, 5.0),
    ]
    result = run("rating_campaign_movies", ratings=[*organic, *suspect, (30, 3, 2.0)])
    assert_same_rows(result, [(1, 15, 3, 4.0, 2.0)])


def test_tag_score_odds_ratio(run):
    ratings = [(1, movie, 5.0) for movie in (0, 1, 2, 20)]
    ratings += [(1, movie, 1.0) for movie in (3, 21, 22)]
    tags = [
        (1, movie, "calm" if movie < 10 else "rare")
        for movie in [*range(10), 20, 21, 22]
    ]
    result = run("tag_score_contrast", ratings=ratings, movie_tags=tags)
    assert_same_rows(result, [("calm", 3, 1, (3.5 / 1.5) / (1.5 / 2.5))])


def test_isolated_user_and_movie_get_equal_bias(run):
    # Each bias b converges to the fixed point b = (2 - b) / 16.
    result = run(
        "bias_adjusted_ratings", ratings=[(1, 1, 5.0), (2, 2, 1.0), (None, 1, 0.0)]
    )
    rows = [(1, 1, 3 + 2 / 17), (2, 1, 3 - 2 / 17)]
    assert_same_rows(
        result, [(subject, *row) for subject in ("movie", "user") for row in rows]
    )


def test_lift_of_movie_pairs_and_triples(run):
    likes = [(user, movie, 4.0) for user in range(15) for movie in (1, 2, 3)]
    likes += [(user, 1, 5.0) for user in range(15, 30)] + [
        (user, 4, 5.0) for user in range(14)
    ]
    expected = [(1, 2, None, 15, 1.0), (1, 3, None, 15, 1.0), (2, 3, None, 15, 2.0)]
    assert_same_rows(
        run("movies_liked_together", ratings=likes), [*expected, (1, 2, 3, 15, 2.0)]
    )
