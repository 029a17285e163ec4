"""Hand-computed edge cases for the reports: ties, null ids, duplicates and rounding."""

from datetime import date, timedelta

from reelmetrics.operators import (
    audits,
    catalog,
    consistency,
    movies,
    tags,
    trends,
    users,
)
from reelmetrics.operators.ratings import rating_distribution
from tests.odd_site import START
from tests.support import assert_same_rows, rows_of, table


def create_ratings_from_counts(spark, counts: dict):
    return table(
        spark,
        "ratings",
        [(user, 1, 3.0) for user, n in counts.items() for _ in range(n)],
    )


def test_percentages_round_half_up(spark):
    ratings = table(spark, "ratings", [(1, 1, 0.5)] + [(None, None, 4.0)] * 799)
    assert rows_of(rating_distribution(ratings)) == [(0.5, 1, 0.13), (4.0, 799, 99.88)]


def test_top_users_break_ties_by_ascending_id_nulls_last(spark):
    activity = users.user_activity(
        create_ratings_from_counts(spark, {None: 2, 9: 2, 3: 2, 1: 1})
    )
    assert [row.user_id for row in users.top_active_users(activity, 3).collect()] == [
        3,
        9,
        None,
    ]


def test_null_user_counts_toward_top_n_but_has_no_preferences(spark):
    ratings = create_ratings_from_counts(spark, {None: 5, 1: 3, 2: 1})
    movies_df = table(spark, "movies", [(1, "A", "War|War"), (1, "A", "War|Drama|")])
    preference = users.top_user_genre_preference(
        ratings, users.user_activity(ratings), movies_df, 2
    )
    assert rows_of(preference) == [(1, "Drama", 3), (1, "War", 9)]
    assert rows_of(users.preference_coverage(preference)) == [(1,)]


def test_top_decile_can_split_ties_and_has_at_least_one_user(spark):
    def compute_contribution(counts):
        activity = users.user_activity(create_ratings_from_counts(spark, counts))
        return rows_of(users.top_decile_contribution(activity))

    assert compute_contribution({0: 10} | dict.fromkeys(range(1, 39), 2)) == [
        (3, 16.28)
    ]
    assert compute_contribution({1: 3, 2: 1}) == [(1, 75.0)]


def test_duplicate_genres_count_as_mentions_but_not_as_movies(spark):
    movies_df = table(
        spark,
        "movies",
        [
            (1, "A", "War|War|War"),
            (2, "B", "Drama"),
            (3, "C", "Drama"),
            (None, "D", "Noir|Noir"),
        ],
    )
    assert rows_of(catalog.top_genres(movies_df)) == [(1, "War", 3), (2, "Drama", 2)]
    assert rows_of(catalog.genre_distribution(movies_df)) == [
        ("Drama", 2, 50.0),
        ("Noir", 0, 0.0),
        ("War", 1, 25.0),
    ]


def test_consistency_grade_uses_unrounded_difference_of_doubles(spark):
    movies_df = table(spark, "movies", [(1, "A", "Drama"), (2, "B", "War")])
    rating_pairs = {1: (4.1, 3.6), 2: (4.33, 3.83), 3: (5.0, 4.0), None: (1.0, 1.0)}
    rows = [
        (user, movie, pair[movie - 1])
        for user, pair in rating_pairs.items()
        for movie in (1, 2)
    ]
    ratings = table(spark, "ratings", [*rows, (4, 1, 2.0)])
    assert rows_of(consistency.user_genre_consistency(ratings, movies_df)) == [
        (1, "Drama", "War", 4.1, 3.6, 0.49999999999999956, "high"),
        (2, "Drama", "War", 4.33, 3.83, 0.5, "fair"),
        (3, "Drama", "War", 5.0, 4.0, 1.0, "low"),
    ]
    assert (
        rows_of(consistency.user_genre_consistency(ratings, movies_df.limit(1))) == []
    )


def test_score_bands_use_unrounded_mean(spark):
    rows = [(1, 1, 4.0), (1, 2, 3.996), (1, 3, 2.0), (1, 4, 2.004), (1, None, 5.0)]
    stats = movies.movie_rating_stats(table(spark, "ratings", rows))
    assert rows_of(movies.movies_by_score(stats)) == [
        (None, "high"),
        (1, "high"),
        (3, "low"),
    ]


def test_top_movies_require_min_ratings_and_catalog_match_and_keep_duplicates(spark):
    rows = (
        [(1, 1, 4.0)] * 15
        + [(1, 2, 5.0)] * 14
        + [(1, 3, 5.0)] * 15
        + [(1, 4, 4.0)] * 15
    )
    stats = movies.movie_rating_stats(table(spark, "ratings", rows))
    movies_df = table(
        spark, "movies", [(1, "b", ""), (1, "B", ""), (2, "C", ""), (4, "A", "")]
    )
    top_movies = movies.top_rated_movies(stats, movies_df, count=2)
    assert [tuple(row) for row in top_movies.collect()] == [
        (1, 4.0, 15, "B"),
        (1, 4.0, 15, "b"),
    ]


def test_tag_mean_weights_movies_equally_and_rounds_half_up(spark):
    ratings = table(spark, "ratings", [(1, 1, 1.0)] * 9 + [(1, 2, 1.01)])
    movie_tags = table(
        spark, "movie_tags", [(1, 1, " "), (2, 1, " "), (1, 2, " "), (1, 3, " ")]
    )
    rated_tags = tags.rated_movie_tags(movie_tags, movies.movie_rating_stats(ratings))
    assert rows_of(tags.tag_rating_preference(rated_tags, min_movies=2)) == [
        (" ", 1.01, 2, 2)
    ]


def test_subtotals_count_multi_genre_movie_once(spark):
    ratings = table(spark, "ratings", [(1, 1, 4.0), (2, 1, 2.0), (1, 2, 0.0)])
    movies_df = table(
        spark, "movies", [(1, "A (1999) ", "Drama|War"), (2, "B (99)", "War")]
    )
    assert_same_rows(
        movies.genre_decade_ratings(ratings, movies_df).filter(
            "grain IN ('decade', 'all')"
        ),
        [
            ("all", None, None, 2, 3, 2.0),
            ("decade", None, None, 1, 1, 0.0),
            ("decade", None, 1990, 1, 2, 3.0),
        ],
    )


def test_genre_profiles_exclude_tag_common_to_all_movies(spark):
    movies_df = table(
        spark, "movies", [(1, "A", "War|War"), (1, "A", "War"), (2, "B", "Drama")]
    )
    tag_rows = [(1, movie, "good") for movie in (1, 2, 3, 4)] + [(1, 1, "tanks")] * 2
    profiles = tags.genre_tag_profiles(table(spark, "movie_tags", tag_rows), movies_df)
    assert rows_of(profiles) == [("War", 1, "tanks", 1, 4.0)]


def test_cohort_is_week_of_first_valid_rating(spark):
    visits = [
        (1, 0, 3.0),
        (1, 1, 3.0),
        (1, 2, 3.0),
        (2, 1, 3.0),
        (3, 0, 9.0),
        (3, 2, 3.0),
    ]
    events = [
        (event_id, user, 1, rating, START + timedelta(days=days_after_saturday), START)
        for event_id, (user, days_after_saturday, rating) in enumerate(visits)
    ]
    assert rows_of(trends.rater_retention(table(spark, "rating_events", events))) == [
        (date(2024, 3, 4), 0, 2, 1.0),
        (date(2024, 3, 4), 1, 1, 0.5),
        (date(2024, 3, 11), 0, 1, 1.0),
    ]


def test_rising_movies_include_new_movie_but_not_popular_movie_at_baseline(spark):
    events = [
        (event_id, 1, 1 if event_id < 5 else 2, 5.0, START, START)
        for event_id in range(7)
    ]
    ratings = table(spark, "ratings", [(1, 1, 3.0)])
    rising = trends.rising_movies(table(spark, "rating_events", events * 2), ratings)
    assert rows_of(rising) == [(START.date(), 1, 2, 2, 2.0, 5.0, None)]


def test_feed_audit_counts_each_bad_event_once(spark):
    late = (1, 1, 1, 3.0, START - timedelta(hours=2), START)
    early_and_invalid = (2, None, 1, 3.0, START + timedelta(seconds=1), START)
    ratings = table(spark, "rating_events", [late] * 3 + [early_and_invalid])
    null_timestamp_tags = table(spark, "tag_events", [(1, 1, 1, "calm", None, START)])
    assert rows_of(audits.feed_audit(ratings, null_timestamp_tags)) == [
        ("ratings", START.date(), 2, 2, 1, 1, 1, 7200.0),
        ("tags", START.date(), 1, 0, 1, 0, 0, None),
    ]
