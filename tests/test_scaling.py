"""Scalability tests: skew handling in joins, limit pushdown and minimal scans."""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import array, desc, explode, lit, spark_partition_id

from reelmetrics import settings
from reelmetrics.graph.bipartite import bipartite
from reelmetrics.operators.relational import with_row_number, top_per_group
from reelmetrics.operators.skew import Spread
from reelmetrics.sources.scratch import (
    CHECKPOINT_DIR,
    IterationState,
    materialize,
    materialize_and_count,
    release,
    tracked_tables,
)
from reelmetrics.sources.tables import read_table
from tests.support import assert_same_rows, get_executed_plan, rows_of


@pytest.fixture
def skewed(spark):
    """3000 rows in eight partitions, a third of which are exact duplicates."""
    df = spark.range(0, 3000, numPartitions=8)
    return df.selectExpr("if(id % 3 = 0, 7, id) AS key", "1 AS x")


def test_salting_distributes_exact_duplicates_of_hot_key(skewed, as_if_huge):
    spread = Spread.of(skewed, "key")
    bucket_counts = spread.scatter(skewed).groupBy(*spread.join_columns).count()
    assert len(spread.hot_hashes) == 1
    assert bucket_counts.agg(F.max("count")).first()[0] < 400


def test_salt_is_stable_under_floating_point_error(skewed, as_if_huge):
    spread = Spread.of(skewed, "key")
    first_run, second_run = (
        spread.scatter(skewed.withColumn("sum", lit(value))).drop("sum")
        for value in (0.1 + 0.2 + 0.3, 0.3 + 0.2 + 0.1)
    )
    assert_same_rows(first_run, second_run)


def test_lookup_replication_factor_is_per_key(spark, skewed, as_if_huge):
    df = skewed.union(spark.range(100).selectExpr("-1L", "1"))
    replicated_df = Spread.of(df, "key").replicate(
        spark.sql("VALUES (7L), (-1L), (8L) AS t (key)")
    )
    assert rows_of(replicated_df.groupBy("key").count()) == [(-1, 2), (7, 16), (8, 1)]


def test_per_key_uses_single_shuffle_that_excludes_hot_keys(skewed, as_if_huge):
    def aggregate(df):
        exploded_df = df.withColumn("part", explode(array("x", "key")))
        return exploded_df.groupBy("key", "part").count().groupBy("key").max("count")

    assert (
        get_executed_plan(Spread({"key": "bigint"}).per_key(skewed, aggregate)).count(
            "Exchange"
        )
        == 1
    )
    spread = Spread.of(skewed, "key")
    assert_same_rows(spread.per_key(skewed, aggregate), aggregate(skewed))
    partitioned_df = spread.per_key(
        skewed, lambda df: df.withColumn("task", spark_partition_id())
    )
    assert partitioned_df.filter("key = 7").distinct().count() == 8


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_with_mixed_key_types(
    spark, skewed, as_if_huge, how
):
    df = skewed.union(spark.range(100).selectExpr("NULL", "2"))
    lookup = spark.sql(
        "VALUES (7, 'a'), (7, 'b'), (8, 'c'), (NULL, 'd'), (-1, 'e') AS t (key, y)"
    )
    assert_same_rows(
        Spread.of(df, "key").join(df, lookup, how), df.join(lookup, "key", how)
    )


def test_salted_join_rejects_join_types_that_leak_replicated_rows(skewed):
    with pytest.raises(ValueError, match="full"):
        Spread.of(skewed, "key").join(skewed, skewed, "full")


def test_top_per_group_applies_limit_before_shuffle(skewed):
    plan = get_executed_plan(top_per_group(skewed, "key", ["x"], 3))
    assert "Partial" in plan[plan.index("Exchange") :]


def test_row_numbers_preserve_order_across_partitions(spark):
    with settings.session_options(spark, {"spark.sql.adaptive.enabled": False}):
        numbered_df = with_row_number(spark.range(1000).orderBy(desc("id")), "number")
    assert len(numbered_df.inputFiles()) > 1
    assert rows_of(numbered_df) == [(value, 1000 - value) for value in range(1000)]


def test_task_retries_do_not_change_counts_or_row_numbers(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    df = spark.range(0, 100, numPartitions=4).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    materialized_df, count = materialize_and_count(df)
    assert count == materialized_df.count() == 100
    assert rows_of(with_row_number(df, "number")) == [
        (value, value + 1) for value in range(100)
    ]


def test_task_count_scales_with_input_size(spark):
    assert [
        settings.estimate_task_count(spark, num_rows) for num_rows in (0, 3e5, 5e6, 1e9)
    ] == [2, 3, 4, 500]
    assert settings.estimate_task_count(spark, 1e14) == 100_000


def test_graph_step_avoids_edge_shuffle_and_leaks_no_cache_or_config(spark, small_dir):
    edges = read_table(spark, small_dir, "ratings")
    original_conf = spark.conf.getAll
    with bipartite(edges) as graph:
        step_df = graph.along_edges(spark.range(100).toDF("user_id"), "user_id")
        plan = get_executed_plan(step_df)
        assert spark.conf.getAll == original_conf
        assert "Exchange" not in plan[: plan.index("InMemoryTableScan")]
    assert "InMemoryTableScan" not in get_executed_plan(step_df.select("user_id"))
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_detects_hot_key_in_highly_compressed_data(spark, tmp_path):
    spark.range(20_000_000).selectExpr("7L AS key").write.parquet(
        str(tmp_path / "equal")
    )
    assert sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 1_000_000
    assert Spread.of(spark.read.parquet(str(tmp_path / "equal")), "key").hot_hashes


def test_key_columns_share_one_sample_and_per_key_scans_once(spark, skewed, as_if_huge):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    df = skewed.mapInArrow(count_rows, skewed.schema)
    by_key, by_x = Spread.each(df, "key", "x")
    assert (by_key, by_x) == (Spread.of(df, "key"), Spread.of(df, "x"))
    assert by_key.hot_hashes and by_x.hot_hashes and rows_read.value == 3000
    assert (
        len(rows_of(by_key.per_key(df, lambda subset: subset.groupBy("key").count())))
        == 2000
    )
    assert rows_read.value == 2 * 3000


def test_iteration_keeps_one_scratch_table_and_never_deletes_input(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR))
    spark.range(5).write.parquet(str(tmp_path / "input"))
    df = input_df = spark.read.parquet(str(tmp_path / "input"))
    existing_dirs = set(checkpoint_dir.glob("scratch-*"))
    state = IterationState()
    for _ in range(3):
        df = state.advance(df.selectExpr("2 * id AS id"))
        assert len(set(checkpoint_dir.glob("scratch-*")) - existing_dirs) == 1
    release(input_df)
    assert rows_of(df) == [(8 * value,) for (value,) in rows_of(input_df)]


def test_tracks_only_tables_materialized_inside_context(spark):
    before_df = materialize(spark.range(3))
    with tracked_tables() as outer:
        outer_df = materialize(before_df)
        with tracked_tables() as inner:
            inner_df = materialize(outer_df)
    after_df = materialize(inner_df)
    assert (outer, inner) == ([outer_df, inner_df], [inner_df])
    release(*outer)
    assert rows_of(before_df) == rows_of(after_df) == [(0,), (1,), (2,)]
