"""Tests for batch job outputs, idempotent reruns and crash recovery."""

import csv
import json
import logging
from datetime import timedelta

import pytest

from reelmetrics.plans import analysis, deliveries, refresh, upserts
from reelmetrics.plans.consolidation import consolidate
from reelmetrics.plans.datasets import DATASETS
from reelmetrics.plans.export import export_json
from reelmetrics.queries.jobs import preprocess_job
from reelmetrics.queries.tags import TAG_AUDIT_SQL
from reelmetrics.sources import files
from reelmetrics.sources.tables import read_table
from tests.odd_site import START
from tests.support import rows_of, sql, write_tables


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def stop(*_arguments):
    raise SimulatedCrash


def write_csv_delivery(path, rating: str) -> str:
    path.mkdir(exist_ok=True)
    lines = {
        "ratings": f"1,{{}},{rating},0",
        "tags": "1,{},calm!,0",
        "movies": "{},Film,Drama|War",
    }
    for name, line in lines.items():
        (path / f"{name}.csv").write_text(
            "\n".join(line.format(movie) for movie in range(10))
        )
    return str(path)


def read_published_rows(report_dir) -> list[dict]:
    parts = sorted(report_dir.glob("*.csv"))
    return [
        row
        for part in parts
        for row in csv.DictReader(part.read_text("utf-8").split("\n"))
    ]


def test_export_reads_all_files_and_warns_on_missing_or_empty_dirs(
    spark, tmp_path, caplog
):
    reports = tmp_path / "reports"
    exports = tmp_path / "exports"
    (reports / "high_score_tags").mkdir(parents=True)
    (reports / "low_score_tags").mkdir()
    for index, body in enumerate(["", "007,3\n", '" ",2\n']):
        (reports / "low_score_tags" / f"part-{index}.csv").write_text(
            f"tag,tag_count\n{body}"
        )
    reconciled = rows_of(
        export_json(spark, str(reports), str(exports)).filter("record_count > 0")
    )

    assert reconciled == [
        ("low_score_tags", "tag", 2, 0, 4.0),
        ("low_score_tags", "tag_count", 2, 0, 5.0),
    ]
    lines = "".join(part.read_text() for part in exports.glob("*/*.json")).splitlines()
    assert sorted(json.loads(line)["tag"] for line in lines) == [" ", "007"]
    assert {dataset_dir.name for dataset_dir in exports.iterdir()} == set(DATASETS)
    assert caplog.text.count("empty or missing") == len(DATASETS) - 1


def test_export_refuses_to_overwrite_input(spark, tmp_path):
    with pytest.raises(ValueError, match="would replace"):
        export_json(spark, str(tmp_path), f"{tmp_path}/")


def test_refresh_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    input_dir = write_csv_delivery(tmp_path / "in", "4.5")
    output_dir = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(analysis, "tag_rating_preference", stop)
        refresh.full_refresh(spark, input_dir, output_dir)
    assert (tmp_path / "out" / "reports" / "rating_distribution").exists()

    monkeypatch.setattr(refresh, "preprocess", stop)
    assert rows_of(refresh.full_refresh(spark, input_dir, output_dir)) == [
        ("calm", 4.5, 10, 10)
    ]
    assert len(list((tmp_path / "out" / "exports").iterdir())) == len(DATASETS)


def test_stage_reruns_only_if_input_or_output_changed(spark, tmp_path):
    source = write_csv_delivery(tmp_path / "in", "4.5")
    target = tmp_path / "out"
    runs = []

    def fake_stage(*_arguments):
        runs.append(write_csv_delivery(target, "1"))

    def trigger_and_count_runs() -> int:
        refresh.run_stage_if_needed(spark, fake_stage, source, str(target))
        return len(runs)

    assert (trigger_and_count_runs(), trigger_and_count_runs()) == (1, 1)
    (target / "tags.csv").write_text("half")
    assert (trigger_and_count_runs(), trigger_and_count_runs()) == (2, 2)
    write_csv_delivery(tmp_path / "in", "3")
    assert (trigger_and_count_runs(), trigger_and_count_runs()) == (3, 3)


def test_catalog_upsert_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    existing = [
        (1, "Old", "War"),
        (1, "Older", "War"),
        (2, "Stays", ""),
        (None, "No id", ""),
    ]
    incoming = [("1", "New", "Sci-Fi"), ("1", "New", "SciFi"), ("3", "Added", None)]
    incoming += [("x", "T", "")]
    baseline_dir = write_tables(tmp_path / "first", movies=existing)
    data_dir = write_tables(tmp_path / "second", movies_raw=incoming)
    store = str(tmp_path / "store")
    before = rows_of(upserts.upsert_catalog(spark, baseline_dir, store))

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "write_text", stop)
        upserts.upsert_catalog(spark, data_dir, store)
    assert rows_of(upserts.upsert_catalog(spark, baseline_dir, store)) == before

    merged = rows_of(upserts.upsert_catalog(spark, data_dir, store))
    assert merged == [
        (None, "No id", "", "kept"),
        (1, "New", "SciFi", "updated"),
        (2, "Stays", "", "kept"),
        (3, "Added", "Unknown", "inserted"),
    ]
    rerun_rows = rows_of(upserts.upsert_catalog(spark, data_dir, store))
    assert [row[:3] for row in rerun_rows] == [row[:3] for row in merged]


def test_latest_valid_event_replaces_all_ratings_for_user_and_movie(spark, tmp_path):
    later = START + timedelta(seconds=1)
    events = [(9, 1, 1, 1.0, START, later), (2, 1, 1, 2.0, later, START)]
    events += [(3, 1, 1, 3.0, later, START)]
    events += [(4, 1, 1, 7.0, later, later), (5, 1, 1, float("nan"), later, later)]
    data_dir = write_tables(
        tmp_path, ratings=[(1, 1, 5.0), (1, 1, 4.0)], rating_events=events
    )
    for _ in range(2):
        merged = upserts.upsert_ratings(spark, data_dir, str(tmp_path / "store"))
        assert rows_of(merged) == [(1, 1, 3.0, "updated")]


def test_ratings_upsert_writes_only_changes_and_preserves_existing_rows(
    spark, tmp_path
):
    existing = [(user, 1, 3.0) for user in [None, *range(50)]]
    store = tmp_path / "store"
    for run_id, users in enumerate([(1, 60), (60, 61)]):
        events = [
            (user + 100 * run_id, user, 1, float(run_id), START, START)
            for user in users
        ]
        data_dir = write_tables(
            tmp_path / str(run_id), ratings=existing, rating_events=events
        )
        merged = upserts.upsert_ratings(spark, data_dir, str(store))
    assert merged.count() == 53
    assert rows_of(merged.filter("rating != 3")) == [
        (1, 1, 0.0, "kept"),
        (60, 1, 1.0, "updated"),
        (61, 1, 1.0, "inserted"),
    ]
    versions = sorted(store.glob("ratings/0*"))
    assert [spark.read.parquet(str(version)).count() for version in versions] == [
        51,
        2,
        2,
    ]


def test_movie_stats_update_is_idempotent_and_reads_history_once(
    spark, tmp_path, monkeypatch
):
    store = str(tmp_path / "store")
    delivery = [("1", "1", "2"), ("x", "2", "5"), ("1", "1", "9")]

    def run_update(dir_name: str, **tables):
        data_dir = write_tables(tmp_path / dir_name, **tables)
        return rows_of(upserts.update_movie_stats(spark, data_dir, store))

    run_update("start", ratings=[(1, 1, 4.0)])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "write_text", stop)
        run_update("stopped", ratings_raw=delivery)
    expected = [(1, 2, 1, 4.0, 3.0), (2, 1, 1, None, 5.0)]
    assert run_update("restarted", ratings_raw=delivery) == expected
    assert run_update("reordered copy", ratings_raw=delivery[::-1]) == expected
    updated_stats = run_update("next", ratings_raw=[("1", "1", "0")])
    assert updated_stats == [(1, 3, 1, 3.0, 2.0), (2, 1, 0, 5.0, 5.0)]
    assert run_update("first once more", ratings_raw=delivery) == updated_stats


def test_stale_or_duplicate_event_in_later_run_writes_nothing(spark, tmp_path):
    newer = (1, 1, 1, 5.0, START, START)
    older = (2, 1, 1, 1.0, START - timedelta(days=2), START)
    for run_id, events in enumerate([[newer], [older], [newer, older]]):
        data_dir = write_tables(
            tmp_path / str(run_id), ratings=[(1, 1, 3.0)], rating_events=events
        )
        merged = upserts.upsert_ratings(spark, data_dir, str(tmp_path / "store"))
        assert rows_of(merged.drop("row_status")) == [(1, 1, 5.0)]
    assert len(list(tmp_path.glob("store/ratings/0*"))) == 2


@pytest.mark.parametrize("step", [1, -1])
def test_malformed_line_counts_are_order_independent(spark, tmp_path, step):
    # These malformed lines are synthetic.
    long_tag = 'a, \\"b\\" ' * 50_000
    lines = [
        "\ufeff1,2,marked",
        "\0",
        "\x1a",
        " \x01 ",
        "," * 1_100_000,
        f'3,4,"{long_tag}"',
    ]
    rows = [
        (line_number, "tags", line) for line_number, line in enumerate(lines[::step])
    ]
    output_dir = tmp_path / "out"
    summary = preprocess_job(
        spark, write_tables(tmp_path, csv_lines=rows), str(output_dir)
    )
    assert rows_of(summary)[-1] == ("tags", 3, 2, 1, 2)
    stored_tags = rows_of(read_table(spark, str(output_dir / "tables"), "movie_tags"))
    assert stored_tags == [(None, 2, "marked"), (3, 4, ("a b " * 50_000).strip())]


def test_fingerprint_detects_changes_above_file_listing_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(refresh, "_MOST_FILES_LISTED_HERE", 2)
    before = refresh._fingerprint_files(spark, write_csv_delivery(tmp_path, "4.5"))
    assert refresh._fingerprint_files(spark, str(tmp_path)) == before
    assert (
        refresh._fingerprint_files(spark, write_csv_delivery(tmp_path, "3")) != before
    )


def test_apply_delivery_is_atomic_across_tables_and_idempotent(
    spark, tmp_path, monkeypatch
):
    existing = {
        "ratings": [(1, 1, 4.0)],
        "movies": [(1, "Old", "War")],
        "movie_tags": [(1, 1, "calm")],
    }
    incoming = {"ratings_raw": [("2", "1", "1")], "movies_raw": [("1", "New", "Noir")]}
    data_dir = write_tables(
        tmp_path / "data", **existing, **incoming, tags_raw=[("2", "1", "dark!")]
    )
    output = tmp_path / "out"
    commit = files.write_text

    def read_stored_tables() -> dict:
        store = deliveries.DeliveryStore(spark, str(output / "store"))
        return {name: rows_of(store.read(name)) for name in existing}

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            files,
            "write_text",
            lambda *args: (commit if "start" in args[1] else stop)(*args),
        )
        deliveries.apply_delivery(spark, data_dir, str(output))
    assert read_stored_tables() == existing

    for _ in range(2):
        result = deliveries.apply_delivery(spark, data_dir, str(output))
        summary = {name: counts for name, *counts in rows_of(result)}
        assert [len(rows) for rows in read_stored_tables().values()] == [2, 1, 2]
        assert summary["rating_distribution"] == [1, 2, 1, 0, 1]
        assert summary["genre_distribution"] == [1, 1, 1, 1, 0]
        assert summary["high_score_tags"] == [1, 0, 0, 1, 0]
        assert summary["top_rated_movies"] == [0, 0, 0, 0, 0]
    assert (
        read_published_rows(output / "reports" / "genre_distribution")[0]["genre"]
        == "Noir"
    )
    changes = spark.read.parquet(str(output / "changes" / "*")).filter(
        "dataset = 'high_score_tags'"
    )
    assert rows_of(changes.select("record", "change")) == [
        ('{"tag":"calm","tag_count":1}', "removed")
    ]


def test_consolidation_merges_movies_and_accounts_for_every_row(spark, tmp_path):
    movies = [(5, "The  Film", "War"), (3, "the film ", "Noir|War"), (3, "zz", "Drama")]
    movies += [(9, "B", "")]
    ratings = [
        (1, 5, 4.0),
        (1, 3, 1.0),
        (1, 3, 1.0),
        (2, 5, 5.0),
        (None, 3, 0.0),
        (1, 7, 0.0),
    ]
    tags = [(1, 5, "Must See"), (1, 3, "mustsee"), (2, None, "mustsee"), (2, 3, " ")]
    data_dir = write_tables(
        tmp_path / "in", movies=movies, ratings=ratings, movie_tags=tags
    )
    assert rows_of(consolidate(spark, data_dir, str(tmp_path))) == [
        (3, "the film ", "Drama|Noir|War", 2, 2, 3.5, 1),
        (9, "B", "", 1, 0, None, 0),
    ]

    def read_rows(name: str) -> list[tuple]:
        return rows_of(spark.read.parquet(str(tmp_path / f"{name}.parquet")))

    assert read_rows("movie_id_map") == [(3, 3), (5, 3), (9, 9)]
    assert read_rows("movie_tags") == [(1, 3, "mustsee")]
    assert rows_of(read_table(spark, str(tmp_path), "ratings")) == [
        (1, 3, 2.0),
        (2, 3, 5.0),
    ]
    reasons = [row[-1] for row in read_rows("quarantine/ratings")]
    assert reasons == ["missing_user_id", "unlisted_movie"]
    assert [row[-1] for row in read_rows("quarantine/movie_tags")] == [
        "missing_movie_id",
        "blank_tag",
    ]
    with pytest.raises(ValueError, match="replace the input"):
        consolidate(spark, data_dir, f"file://{data_dir}/")
