"""Check how many times the large jobs scan their tables. All test data is synthetic."""

import math
import uuid
from collections.abc import Callable
from functools import partial

import pytest

from reelmetrics import settings
from reelmetrics.operators.skew import Spread
from reelmetrics.plans.datasets import DATASETS
from reelmetrics.plans.deliveries import STORED_TABLES, DeliveryStore, apply_delivery
from reelmetrics.queries import jobs, similarity
from reelmetrics.sources.scratch import (
    materialize,
    materialize_split,
    tracked_tables,
    materialized_row_count,
)
from reelmetrics.sources.tables import read_table
from tests.support import assert_same_rows, rows_of, sql, write_tables
from tests.test_footprints import random_ratings

NUM_RATINGS = 40_000


def run_and_count_input_rows(spark, action: Callable) -> tuple:
    """Run ``action`` and return its result and the number of rows its tasks read from files."""
    context = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        result = action()
    finally:
        context.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context.statusStore()
    job_infos = [
        tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag)
    ]
    stage_ids = {stage_id for job in job_infos for stage_id in job.stageIds()}
    return result, sum(
        store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )


@pytest.fixture(scope="module")
def site_dir(tmp_path_factory) -> str:
    """1000 users who each rate one hot movie and 39 of 80 others, plus a small pending delivery."""
    return write_tables(
        tmp_path_factory.mktemp("site"),
        ratings=random_ratings(1000, 80, 39)
        + [(user, 80, 4.5) for user in range(1000)],
        movies=[
            (movie, "Title", ["Drama|War", "Noir|Drama"][movie % 2])
            for movie in range(81)
        ],
        movie_tags=[(1, movie, "calm") for movie in range(81)],
        ratings_raw=[(str(user), "3", "4.1") for user in range(990, 1010)],
        movies_raw=[("2", "New", "Noir")],
    )


@pytest.fixture
def hot_blockbuster(spark):
    with settings.session_options(spark, {settings.HOT_KEY_ROWS: 800}):
        yield


def test_hot_key_detection_scans_only_precomputed_counts(
    spark, site_dir, hot_blockbuster
):
    ratings = read_table(spark, site_dir, "ratings")
    counts = materialize(ratings.groupBy("movie_id").count())
    spread, rows_read = run_and_count_input_rows(
        spark, lambda: Spread.of(ratings, "movie_id", counts=counts)
    )
    assert rows_read == 81
    replicated_df = spread.replicate(counts).filter(spread.is_hot())
    assert rows_of(replicated_df) == [(80, 1000, 0), (80, 1000, 1)]


def test_delivery_does_not_aggregate_stored_ratings_twice(
    spark, site_dir, hot_blockbuster
):
    rows, rows_read = run_and_count_input_rows(
        spark, lambda: rows_of(jobs.apply_delivery_job(spark, site_dir))
    )
    assert_same_rows(rows, sql(site_dir, jobs.APPLY_DELIVERY_JOB_SQL))
    assert NUM_RATINGS < rows_read < 9 * NUM_RATINGS


def test_incremental_totals_match_full_recompute(spark, tmp_path):
    ratings = [
        (None, 1, 4.1),
        (1, None, 0.0),
        (None, None, 3.0),
        (1, 1, 4.1),
        (1, 2, 0.3),
    ] * 16
    raw_ratings = [
        ("x", "1", "4.1"),
        ("1", "x", "0"),
        ("2", "3", "1.7"),
        ("3", "5", "5"),
    ] * 16
    data_dir = write_tables(
        tmp_path / "data",
        ratings=ratings + [(2, 3, None), (2, 4, None)],
        movies=[(movie, "Old", "War|Noir") for movie in (None, 1, 1, 2, 3, 4)],
        movie_tags=[
            (1, movie, tag)
            for movie in (None, 1, 2, 3, 4, 5)
            for tag in (None, "", "a")
        ],
        ratings_raw=raw_ratings + [(None, None, None)],
        movies_raw=[("5", "New", "Drama"), ("2", "New", "War")],
    )
    fresh_dir = tmp_path / "at once"
    resumed_dir = tmp_path / "resumed"
    initial_tables = {name: read_table(spark, data_dir, name) for name in STORED_TABLES}
    DeliveryStore(spark, str(resumed_dir / "store")).commit("start", **initial_tables)

    def run_delivery(output_dir) -> list:
        summary = rows_of(apply_delivery(spark, data_dir, str(output_dir)))
        store = DeliveryStore(spark, str(output_dir / "store"))
        return [summary, *(rows_of(store.report(name, 1)) for name in DATASETS)]

    assert run_delivery(fresh_dir) == run_delivery(resumed_dir)


@pytest.fixture(scope="module")
def odd_ratings_dir(tmp_path_factory) -> str:
    """Ratings with null ids and values, and duplicates whose mean decides if a movie is liked."""
    ratings = random_ratings(70, 30, 8) + [(user, 30, 4.0) for user in range(70)]
    ratings += [(70, movie, 5.0) for movie in range(28)] + [
        (user, 31, 0.0) for user in range(70)
    ]
    ratings += [
        (None, 1, 5.0),
        (1, None, 5.0),
        (71, 2, None),
        (71, 3, 5.0),
        (72, 4, None),
    ]
    ratings += [(73, 5, 5.0), (73, 5, 3.0), (74, 5, 5.0), (74, 5, 2.5), *ratings[:50]]
    return write_tables(tmp_path_factory.mktemp("odd ratings"), ratings=ratings)


@pytest.mark.parametrize("size", [0, 30])
def test_reading_one_split_does_not_scan_the_other(spark, size):
    df = spark.range(size).selectExpr("id", "nullif(id % 3, 2) AS kind")
    full_df, matched_df, unmatched_df = materialize_split(df, df.kind == 0)
    assert rows_of(full_df) == rows_of(df) and materialized_row_count(full_df) == size
    for split_df, condition in [
        (matched_df, "id % 3 = 0"),
        (unmatched_df, "id % 3 != 0"),
    ]:
        actual, rows_read = run_and_count_input_rows(spark, partial(rows_of, split_df))
        assert actual == rows_of(df.filter(condition)) and rows_read == len(actual)


def test_recommendations_add_one_scan_to_similar_movies(
    spark, site_dir, hot_blockbuster
):
    _, baseline_rows_read = run_and_count_input_rows(
        spark, lambda: rows_of(similarity.similar_movies(spark, site_dir))
    )
    rows, rows_read = run_and_count_input_rows(
        spark, lambda: rows_of(similarity.neighbour_recommendations(spark, site_dir))
    )
    assert_same_rows(rows, sql(site_dir, similarity.NEIGHBOUR_RECOMMENDATIONS_SQL))
    assert rows_read - baseline_rows_read < 1.1 * NUM_RATINGS


def test_recommendations_with_null_and_duplicate_ratings(
    spark, odd_ratings_dir, as_if_huge
):
    actual = rows_of(similarity.neighbour_recommendations(spark, odd_ratings_dir))
    assert_same_rows(
        actual, sql(odd_ratings_dir, similarity.NEIGHBOUR_RECOMMENDATIONS_SQL)
    )
    assert {user for user, *_ in actual if user > 70} == {71, 73}


def test_similar_movies_avoids_sampling_and_rescanning_aggregates(
    spark, site_dir, hot_blockbuster
):
    rows, rows_read = run_and_count_input_rows(
        spark, lambda: rows_of(similarity.similar_movies(spark, site_dir))
    )
    assert_same_rows(rows, sql(site_dir, similarity.SIMILAR_MOVIES_SQL))
    assert NUM_RATINGS < rows_read < 4 * NUM_RATINGS + 1.5 * math.comb(81, 2)


def test_very_active_user_is_isolated_with_few_scans(spark, tmp_path):
    ratings = random_ratings(2000, 12, 10) + [(-1, movie, 3.0) for movie in range(30)]
    data_dir = write_tables(tmp_path, ratings=ratings)
    with settings.session_options(spark, {settings.MAX_LIST_LENGTH: 20}):
        rows, rows_read = run_and_count_input_rows(
            spark, lambda: rows_of(similarity.similar_movies(spark, data_dir))
        )
    assert_same_rows(rows, sql(data_dir, similarity.SIMILAR_MOVIES_SQL))
    assert rows_read < 6.5 * len(ratings)


def test_similar_movies_with_null_and_duplicate_ratings(
    spark, odd_ratings_dir, as_if_huge
):
    actual = rows_of(similarity.similar_movies(spark, odd_ratings_dir))
    assert_same_rows(actual, sql(odd_ratings_dir, similarity.SIMILAR_MOVIES_SQL))
    assert {movie for movie, *_ in actual} == set(range(31))


def test_key_counts_detect_hot_user_and_zero_rated_hot_movie(
    spark, tmp_path, as_if_huge
):
    ratings = [(-1, movie, 3.0) for movie in range(70)] + [
        (user, -2, 0.0) for user in range(70)
    ]
    with tracked_tables() as tables:
        similarity.similar_movies(spark, write_tables(tmp_path, ratings=ratings))
    ratings_df = tables[0]
    by_user, by_movie = Spread.each(ratings_df, "basket", "item")
    assert rows_of(ratings_df.filter(by_user.is_hot()).select("basket").distinct()) == [
        (-1,)
    ]
    assert rows_of(ratings_df.filter(by_movie.is_hot()).select("item").distinct()) == [
        (-2,)
    ]
