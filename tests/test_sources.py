"""Tests for reading deliveries, publishing results and scratch storage. All data is synthetic."""

import itertools
import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from reelmetrics.sources import scratch
from reelmetrics.sources.delivery import read_raw_csv
from reelmetrics.sources.published import publish_csv, publish_json
from reelmetrics.sources.tables import SCHEMAS, read_table, write_table
from tests.support import assert_same_rows, rows_of, table


def parse_csv_lines(spark, tmp_path, lines):
    path = tmp_path / "tags.csv"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return read_raw_csv(spark, str(path), SCHEMAS["tags_raw"])


def test_raw_csv_is_parsed_without_trimming_or_casting(spark, tmp_path):
    cases = {
        "user_id,movie_id,tag,time": ("user_id", "movie_id", "tag"),
        "# remark": ("# remark", None, None),
        " 1 ,\t,007": (" 1 ", "\t", "007"),
        '1,"a, \\"b\\" \\\\",é': ("1", 'a, "b" \\', "é"),
        '1,say "hi",a\\\\b': ("1", 'say "hi"', "a\\\\b"),
        '1,"a\\b",null': ("1", "a\\b", "null"),
        '1, "a,b"': ("1", ' "a', 'b"'),
        '"",,""': (None, None, None),
        "1,2,3" + ",x" * 30_000: ("1", "2", "3"),
    }
    assert_same_rows(
        parse_csv_lines(spark, tmp_path, [*cases, "", " \t "]), cases.values()
    )


def test_malformed_quote_does_not_drop_current_or_next_row(spark, tmp_path):
    rows = rows_of(
        parse_csv_lines(spark, tmp_path, ['1,2,"open', '2,2,"a"b"', "3,2,fine"])
    )
    assert [row[0] for row in rows] == ["1", "2", "3"]
    assert rows[2] == ("3", "2", "fine")


def test_publish_csv_round_trips_special_characters(spark, tmp_path):
    alphabet = ['"', "\\", ",", " ", "\t", "#", "0", "é", "🎬", "\x0b", " ", "﻿"]
    alphabet += ["\0"]
    texts = [
        "".join(chars)
        for size in (1, 2, 3)
        for chars in itertools.product(alphabet, repeat=size)
    ]
    rows = [
        (movie_id, text, text)
        for movie_id, text in enumerate([*texts, "null", "x" * 100_000])
    ]
    rows += [(None, "title", "genres")] * 2
    published_df = publish_csv(
        table(spark, "movies", rows).repartition(3), str(tmp_path / "out")
    )
    assert len(list((tmp_path / "out").glob("*.csv"))) == 3
    assert_same_rows(published_df, rows)


def test_publish_csv_overwrites_output_and_reads_empty_string_as_null(spark, tmp_path):
    publish_csv(table(spark, "movies", [(1, "old", "War")]), str(tmp_path / "out"))
    published_df = publish_csv(
        table(spark, "movies", [(2, "new", "")]), str(tmp_path / "out")
    )
    assert rows_of(published_df) == [(2, "new", None)]


def test_publish_json_rounds_half_up_and_preserves_strings_and_nulls(spark, tmp_path):
    df = spark.sql(
        "SELECT 1.005F AS single, 2.675D AS double, '007' AS digits, '雨🎬' AS text, "
        "CAST(NULL AS bigint) AS id"
    )
    published_df = publish_json(df, str(tmp_path / "out"))
    (line,) = (path.read_text("utf-8") for path in (tmp_path / "out").glob("*.json"))
    expected = {
        "single": 1.01,
        "double": 2.68,
        "digits": "007",
        "text": "雨🎬",
        "id": None,
    }
    assert json.loads(line) == expected and "雨🎬" in line
    assert rows_of(published_df) == [tuple(expected.values())]


def test_cleaned_tables_use_snappy_and_read_back_with_bigint_ids(spark, tmp_path):
    cleaned_df = spark.sql("SELECT 1 AS user_id, -2 AS movie_id, 4.5F AS rating")
    write_table(cleaned_df, str(tmp_path), "ratings")
    (part_file,) = (tmp_path / "ratings.parquet").glob("*.parquet")
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "SNAPPY"
    assert rows_of(read_table(spark, str(tmp_path), "ratings")) == [(1, -2, 4.5)]


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    materialized_df, count = scratch.materialize_and_count(spark.range(5))
    checkpoint_uri = Path(spark.conf.get(scratch.CHECKPOINT_DIR)).as_uri()
    assert count == 5 and all(
        path.startswith(checkpoint_uri) for path in materialized_df.inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
