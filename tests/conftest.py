import os
from pathlib import Path

import pytest

from reelmetrics import settings
from reelmetrics.session import open_session
from tests.odd_site import build_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = open_session(
        {
            # Use four threads and retry a failed task once.
            "spark.master": "local[4, 2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": 4,
            # Fail on implicit cross joins, including those in intermediate results.
            "spark.sql.crossJoin.enabled": False,
            # Tests measure read I/O with Hadoop's statistics, which exclude vectored reads.
            "spark.hadoop.parquet.hadoop.vectored.io.enabled": False,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd site"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_huge(spark):
    """Force large-table code paths on small data: hot keys, list length limits, shuffle joins."""
    options = {
        settings.HOT_KEY_ROWS: 60,
        settings.MAX_LIST_LENGTH: 24,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings.session_options(spark, options):
        yield
