"""Compare approximate queries with exact counts, on data large enough that sketches are inexact."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pytest

from reelmetrics.queries import estimates
from reelmetrics.queries.sql_parts import (
    DISTINCT_MOVIE_GENRES,
    RATINGS_WITH_IDS,
    VALID_EVENTS,
)
from tests.odd_site import START, build_edge_case_tables
from tests.support import add_file, rows_of, sql, write_tables


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory) -> str:
    """Write the edge-case dataset with 120,000 extra rows each of ratings, tags and events."""
    data_dir = tmp_path_factory.mktemp("busy")
    rng = random.Random(2)

    def sample_skewed_id() -> int:
        return int(rng.paretovariate(0.15)) % 10**9

    for part in range(3):
        row_ids = range(1000 + part * 40_000, 41_000 + part * 40_000)
        add_file(
            data_dir,
            "ratings",
            [(n % 70_000, sample_skewed_id(), 3.0) for n in row_ids],
        )
        add_file(
            data_dir,
            "movie_tags",
            [(1, 1, f"tag {sample_skewed_id()}") for _ in row_ids],
        )
        days = {
            n: START + timedelta(days=rng.choice([1, 2, 7, 8, 28, 29, 70]))
            for n in row_ids
        }
        events = [(n, n % 50_000, 1, 3.0, days[n], START) for n in row_ids]
        add_file(data_dir, "rating_events", events)
    return write_tables(data_dir, **build_edge_case_tables())


def assert_close_counts(estimated, exact):
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_genre_audience_estimates_are_within_tolerance(spark, busy_dir, as_if_huge):
    query = f"""
        SELECT genre, count(*), count(DISTINCT user_id)
        FROM {RATINGS_WITH_IDS} JOIN {DISTINCT_MOVIE_GENRES} USING (movie_id) GROUP BY genre
    """
    estimated = estimates.approx_genre_audience(spark, busy_dir)
    assert_close_counts(rows_of(estimated), rows_of(sql(busy_dir, query)))


def test_active_users_are_estimated_from_compact_stored_sketches(
    spark, busy_dir, tmp_path
):
    query = f"""
        SELECT day, count(*) FILTER (age = 0), count(DISTINCT user_id) FILTER (age = 0),
               count(DISTINCT user_id) FILTER (age < 7), count(DISTINCT user_id)
        FROM (
            SELECT day, day - rating_day AS age, user_id
            FROM (SELECT DISTINCT rating_day AS day FROM {VALID_EVENTS}), {VALID_EVENTS}
        )
        WHERE age BETWEEN 0 AND 27 GROUP BY day
    """
    estimated = rows_of(estimates.approx_active_users(spark, busy_dir, str(tmp_path)))
    assert_close_counts(estimated, rows_of(sql(busy_dir, query)))
    stored = spark.read.parquet(str(tmp_path / "daily_user_sketches.parquet")).collect()
    assert len(stored) == len(estimated) and all(
        len(row.user_sketch) < 17_000 for row in stored
    )


def test_activity_percentiles_are_within_rank_tolerance(spark, busy_dir):
    estimated = rows_of(estimates.approx_activity_percentiles(spark, busy_dir))
    assert len(estimated) == 10
    for subject, percentile, subject_count, value in estimated:
        query = f"SELECT count(*) FROM ratings WHERE {subject}_id IS NOT NULL GROUP BY {subject}_id"
        counts = sorted(sql(busy_dir, query).column(0).to_pylist())
        tolerance = 0.001 * len(counts) + 1
        target_rank = len(counts) * percentile / 100
        assert subject_count == len(counts) and value in counts
        min_rank = bisect_left(counts, value) + 1
        max_rank = bisect_right(counts, value)
        assert min_rank - tolerance <= target_rank <= max_rank + tolerance


def test_finds_frequent_tags_in_long_tailed_distribution(spark, busy_dir):
    counts = Counter(
        sql(busy_dir, "SELECT tag FROM movie_tags WHERE tag <> ''")["tag"].to_pylist()
    )
    estimated = dict(rows_of(estimates.approx_frequent_tags(spark, busy_dir)))
    total_count = counts.total()
    assert len(counts) > 20_000
    assert {tag for tag, count in counts.items() if count >= 0.01 * total_count} <= set(
        estimated
    )
    for tag, estimate in estimated.items():
        assert counts[tag] >= 0.005 * total_count
        assert abs(estimate - counts[tag]) <= 0.001 * total_count
