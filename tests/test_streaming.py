"""Arrival order, batch boundaries, redeliveries and crashes must not change a streaming result."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from reelmetrics import settings
from reelmetrics.queries import streams
from reelmetrics.queries.registry import QUERIES
from reelmetrics.sources import files
from reelmetrics.streaming.scoreboards import TopRatedMovies
from tests.odd_site import START, build_edge_case_tables
from tests.support import add_file, assert_same_rows, rows_of, sql, write_tables

STREAM_QUERIES = [name for name in QUERIES if name.startswith("stream_")]
FEEDS = ["ratings_raw", "rating_events", "tag_events"]
OPTIONS = {"files_per_batch": 1}
MINUTES_PER_DAY = 24 * 60


def timestamp_at(minutes: float):
    return START + timedelta(minutes=minutes)


def make_event(event_id: int, minutes: float, value=4.0, movie: int = 1) -> tuple:
    return (event_id, 1, movie, value, timestamp_at(minutes), timestamp_at(minutes))


def append_feeds_and_run(spark, tmp_path, job, options=OPTIONS, **feeds):
    data_dir = write_tables(tmp_path / "data", **feeds)
    return rows_of(job(spark, data_dir, str(tmp_path / "out"), **options))


def delete_last_commit(output_dir) -> None:
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in output_dir.glob("_checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAM_QUERIES)
def test_out_of_order_batches_with_replay_match_batch_result(
    spark, tmp_path, as_if_huge, name
):
    tables = build_edge_case_tables()
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    write_tables(data_dir, **tables | {feed: tables[feed][0::3] for feed in FEEDS})
    with settings.session_options(
        spark, {"spark.sql.session.timeZone": "America/New_York"}
    ):
        for offset in (1, 2):
            for feed in FEEDS:
                add_file(data_dir, feed, tables[feed][offset::3])
            delete_last_commit(output_dir)
            result = rows_of(
                QUERIES[name](spark, str(data_dir), str(output_dir), **OPTIONS)
            )
            assert result
            assert_same_rows(
                result, sql(str(data_dir), getattr(streams, f"{name.upper()}_SQL"))
            )


def test_crash_between_table_commits_causes_no_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    job = streams.stream_current_movie_ratings
    original_write_text = files.write_text
    append_feeds_and_run(spark, tmp_path, job, rating_events=[make_event(1, 10, 2.0)])

    def fail_on_ratings_commit(session, path, text):
        if "current_movie_ratings" in path:
            raise OSError("stopped")
        original_write_text(session, path, text)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "write_text", fail_on_ratings_commit)
        append_feeds_and_run(
            spark, tmp_path, job, rating_events=[make_event(2, 20, 5.0)]
        )
    assert not spark.streams.active
    late_events = [make_event(3, 0, 1.0), make_event(2, 20, 5.0)]
    assert append_feeds_and_run(spark, tmp_path, job, rating_events=late_events) == [
        (1, 1, 5.0, 2)
    ]


def test_late_event_merges_two_sessions(spark, tmp_path):
    job = streams.stream_rating_sessions
    hourly_events = [make_event(1, 0, 1.0), make_event(2, 60, 2.0)]
    sessions = append_feeds_and_run(spark, tmp_path, job, rating_events=hourly_events)
    assert [row[1:3] for row in sessions] == [
        (timestamp_at(0), timestamp_at(0)),
        (timestamp_at(60), timestamp_at(60)),
    ]
    merged = append_feeds_and_run(
        spark, tmp_path, job, rating_events=[make_event(3, 30, 3.0, movie=2)]
    )
    assert merged == [(1, timestamp_at(0), timestamp_at(60), 3, 2, 2.0)]


def test_late_rating_retracts_unmatched_tag_row(spark, tmp_path):
    job = streams.stream_tags_with_ratings
    unmatched = append_feeds_and_run(
        spark,
        tmp_path,
        job,
        tag_events=[make_event(1, 0, "Odd!")],
        rating_events=[make_event(1, 60.001)],
    )
    assert unmatched == [(1, None, 1, 1, "Odd!", None)]
    matched = append_feeds_and_run(
        spark, tmp_path, job, rating_events=[make_event(2, -60), make_event(3, 60)]
    )
    assert matched == [(1, 2, 1, 1, "Odd!", 4.0), (1, 3, 1, 1, "Odd!", 4.0)]


def test_archive_partitions_by_day_and_quarantines_invalid_events(spark, tmp_path):
    events = [
        make_event(1, 0),
        make_event(2, 60),
        make_event(3, 0, 5.5),
        make_event(3, 0, 5.5),
        make_event(4, 0, None),
    ]
    events += [make_event(event_id, 0) for event_id in range(5, 20)]
    append_feeds_and_run(
        spark, tmp_path, streams.stream_rating_archive, rating_events=events
    )
    partitions = sorted(
        path.name
        for path in (tmp_path / "out" / "archive.parquet").glob("rating_day=*")
    )
    assert partitions == ["rating_day=2024-03-09", "rating_day=2024-03-10"]
    assert len(list((tmp_path / "out").glob("archive.parquet/*/*/*.parquet"))) == len(
        partitions
    )
    quarantine = spark.read.parquet(str(tmp_path / "out" / "quarantine.parquet"))
    assert rows_of(quarantine.select("event_id", "reason")) == [
        (3, "rating_out_of_range"),
        (4, "missing_rating"),
    ]


def test_events_months_late_are_deduplicated_and_counted(spark, tmp_path):
    job = streams.stream_rating_distribution
    gap_minutes = 200 * MINUTES_PER_DAY
    append_feeds_and_run(
        spark,
        tmp_path,
        job,
        rating_events=[make_event(1, 0)] * 500 + [make_event(2, gap_minutes)],
    )
    late_events = [
        make_event(1, 0),
        make_event(3, 0, 1.0),
        make_event(4, -gap_minutes, 1.0),
    ]
    assert append_feeds_and_run(spark, tmp_path, job, rating_events=late_events) == [
        (1, 2, 50),
        (4, 2, 50),
    ]


def test_late_event_extends_multi_day_session(spark, tmp_path):
    job = streams.stream_rating_sessions
    events = [make_event(n, 30 * n) for n in range(200)]
    append_feeds_and_run(spark, tmp_path, job, rating_events=events)
    extended = append_feeds_and_run(
        spark, tmp_path, job, rating_events=[make_event(200, 6000)]
    )
    assert extended == [(1, timestamp_at(0), timestamp_at(6000), 201, 1, 4.0)]


def test_unchanged_movie_enters_top_n_when_candidate_ratings_drop(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(TopRatedMovies, "list_length", 2)
    monkeypatch.setattr(TopRatedMovies, "most_contenders", 3)
    job = streams.stream_top_rated_movies
    stored_ratings = [(1, movie, 5 - movie / 2) for movie in range(1, 7)] * 15

    def run_and_get_top_ids(**tables) -> list[int]:
        return [row[0] for row in append_feeds_and_run(spark, tmp_path, job, **tables)]

    def make_rating_events(movie: int, rating: float) -> list[tuple]:
        return [make_event(1000 * movie + n, 0, rating, movie) for n in range(200)]

    movies = [(movie, "Film", "War") for movie in range(1, 7)]
    assert run_and_get_top_ids(
        ratings=stored_ratings, movies=movies, rating_events=make_rating_events(6, 5.0)
    ) == [1, 6]
    assert run_and_get_top_ids(
        rating_events=make_rating_events(1, 0.5) + make_rating_events(2, 0.5)
    ) == [3, 6]


def test_top_n_is_complete_when_no_candidate_is_in_catalog(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(TopRatedMovies, "most_contenders", 2)
    tables = {
        "ratings": [(1, movie, 4.0) for movie in (1, 2, 3)] * 15,
        "movies": [(3, "Film", "")],
    }
    top_movies = append_feeds_and_run(
        spark, tmp_path, streams.stream_top_rated_movies, **tables
    )
    assert top_movies == [(3, 4.0, 15, "Film")]


@pytest.fixture
def bytes_read(spark):
    """Yield a function returning total file bytes read. Read-ahead is off so it can't mask page reads."""
    fs_class = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem")
    hadoop_conf = fs_class.getLocal(spark._jsc.hadoopConfiguration()).getConf()
    original_buffer_size = hadoop_conf.get("io.file.buffer.size")
    hadoop_conf.set("io.file.buffer.size", "512")
    yield lambda: sum(stats.getBytesRead() for stats in fs_class.getAllStatistics())
    hadoop_conf.set("io.file.buffer.size", original_buffer_size)


@pytest.mark.parametrize("name", STREAM_QUERIES[3:])
def test_batch_bytes_read_grow_sublinearly_with_history(
    spark, tmp_path, bytes_read, name
):
    def measure_batch_bytes_read(days: int) -> int:
        base_dir = tmp_path / str(days)
        events_per_day = 400
        history = [
            (
                n,
                n * 7919 % 100_003,
                n // 3,
                timestamp_at(n * MINUTES_PER_DAY / events_per_day),
            )
            for n in range(days * events_per_day)
        ]
        # Pick rows from full pages only: the size of the last page is unrelated to history length.
        batch = [(-1 - n, *rest) for n, *rest in history[:: len(history) // 3]]
        static_tables = {
            "ratings": [(1, n // 15, 3.0) for n in range(5 * len(history))],
            "movie_tags": [],
        }
        static_tables["movies"] = [
            (movie, "Film", "War") for movie in range(0, 2000, 10)
        ]
        for events, tables in [(history, static_tables), (batch, {})]:
            tables["rating_events"] = [(*ids, 4.0, time, time) for *ids, time in events]
            tables["tag_events"] = [
                (*ids, f"tag{ids[0]}", time, time) for *ids, time in events
            ]
            for table_name, rows in tables.items():
                add_file(base_dir / "data", table_name, rows)
            bytes_before = bytes_read()
            QUERIES[name](spark, str(base_dir / "data"), str(base_dir / "out"))
        return bytes_read() - bytes_before

    assert measure_batch_bytes_read(days=450) < 2 * measure_batch_bytes_read(days=45)
