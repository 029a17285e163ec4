import pytest

from reelmetrics import settings
from reelmetrics.llm import blocks
from tests.llm.corpora import odd_rows, write_documents


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def corpus_dir(request, small_dir, tmp_path_factory) -> str:
    """Return a data directory with a sample, edge-case or empty ``documents`` table."""
    if request.param == "sample":
        return small_dir
    rows = odd_rows() if request.param == "odd" else []
    return write_documents(tmp_path_factory.mktemp(request.param), rows)


@pytest.fixture
def in_small_pieces(spark, as_if_huge, monkeypatch):
    """Lower size limits so a small corpus has many blocks, shards and buckets, plus hot keys."""
    monkeypatch.setattr(blocks, "_TEXT_BYTES_PER_BUCKET", 10_000)
    with settings.session_options(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}
    ):
        yield
