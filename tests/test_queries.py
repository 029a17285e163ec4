"""Compare each query with its reference SQL on sample, skewed edge-case and empty data."""

import inspect

import pytest

from reelmetrics import settings
from reelmetrics.queries.registry import QUERIES
from tests.support import assert_same_rows, get_executed_plan, rows_of, sql

REFERENCE_SQL = {
    name: definition
    for name, query in QUERIES.items()
    if (definition := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
# Streaming jobs are run on the edge-case data in their own tests, batch by batch.
BATCH_QUERIES = [name for name in REFERENCE_SQL if not name.startswith("stream_")]


def assert_matches_reference(spark, name: str, data_dir: str) -> int:
    result = QUERIES[name](spark, data_dir)
    expected = sql(data_dir, REFERENCE_SQL[name])
    plan = get_executed_plan(result)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "Python" not in plan
    actual = result.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
    return actual.num_rows


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_on_sample_data(spark, small_dir, name):
    assert assert_matches_reference(spark, name, small_dir) > 0


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_on_skewed_edge_case_data_with_non_default_config(
    spark, odd_dir, as_if_huge, name
):
    options = {
        "spark.sql.ansi.enabled": False,
        "spark.sql.session.timeZone": "America/New_York",
    }
    with settings.session_options(spark, options):
        assert assert_matches_reference(spark, name, odd_dir) > 0


@pytest.mark.parametrize("name", QUERIES)
def test_on_empty_tables(spark, empty_dir, name):
    if name in REFERENCE_SQL:
        assert_matches_reference(spark, name, empty_dir)
    else:
        assert rows_of(QUERIES[name](spark, empty_dir)) == []
