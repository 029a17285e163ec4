import pytest

from reelmetrics.llm.__main__ import JOBS, main


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert len(JOBS) == 10 and all(name in help_text for name in JOBS)


def test_job_writes_result_to_parquet(spark, small_dir, tmp_path):
    main(["secret_spans", small_dir, str(tmp_path)])
    assert spark.read.parquet(str(tmp_path / "secret_spans.parquet")).count() == 200
