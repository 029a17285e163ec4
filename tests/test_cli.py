"""Tests for the command-line interface."""

import pytest

from reelmetrics.cli import main
from reelmetrics.queries.registry import QUERIES


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_stage_reads_input_dir_and_writes_output_dir(spark, tmp_path, capsys):
    for name, line in {
        "ratings": "1,2,3.5",
        "tags": "1,2,calm",
        "movies": "2,Film,War",
    }.items():
        (tmp_path / f"{name}.csv").write_text(line)
    main(["preprocess", str(tmp_path), str(tmp_path / "tables")])
    assert "clean_rows" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "tables" / "ratings.parquet")).first() == (
        1,
        2,
        3.5,
    )


@pytest.mark.parametrize(
    ("name", "stored"),
    [
        ("top_genres", "top_genres.parquet/*.parquet"),
    ],
)
def test_query_writes_result_to_output_dir(spark, small_dir, tmp_path, name, stored):
    main(["run", name, small_dir, str(tmp_path)])
    assert list(tmp_path.glob(stored))


@pytest.mark.parametrize(
    "arguments",
    [
        "run no_such_query in out",
        "run top_genres in out --files-per-batch 1",
        "analyze in out --conf no-value",
    ],
)
def test_invalid_arguments_are_reported_before_spark_starts(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments.split())
    assert exc_info.value.code == 2 and "error" in capsys.readouterr().err
