"""Tests for ``VersionedTable``, which backs the merges and the streaming results."""

import random

import pytest
from pyspark.sql.functions import col

from reelmetrics import settings
from reelmetrics.sources.tables import SCHEMAS
from reelmetrics.sources.versioned import VersionedTable
from tests.support import get_executed_plan, rows_of, table


def ratings_table(spark, tmp_path, **options) -> VersionedTable:
    return VersionedTable(spark, str(tmp_path), SCHEMAS["ratings"], **options)


def test_upserts_and_deletes_match_reference_dict_across_compactions(spark, tmp_path):
    rng = random.Random(3)
    keys = [(user, movie) for user in (1, 2, 3) for movie in (1, None)]
    versioned = ratings_table(
        spark, tmp_path, key=["user_id", "movie_id"], max_changes=3
    )
    expected, history = {}, []
    for version in range(8):
        upserts = {key: float(version) for key in rng.sample(keys, 2)}
        deleted_keys = rng.sample(keys, 2)
        versioned.upsert(
            table(spark, "ratings", [(*key, value) for key, value in upserts.items()]),
            version,
            deleted=table(spark, "ratings", deleted_keys),
        )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | upserts
        history.append(rows_of((*key, value) for key, value in expected.items()))
        assert rows_of(versioned.read()) == history[-1]
    assert rows_of(versioned.read(before=7)) == history[6]
    user_ids_df = spark.range(2, 5).toDF("user_id")
    assert rows_of(versioned.read(6, among=user_ids_df)) == [
        row for row in history[5] if row[0] >= 2
    ]
    assert ratings_table(spark, tmp_path).versions == versioned.versions
    assert [
        entry.number for entry in versioned.versions if entry.kind == "snapshot"
    ] == [3, 6]

    live_files = {
        *versioned.read().inputFiles(),
        *versioned.read(before=7).inputFiles(),
    }
    obsolete = versioned.obsolete_folders()
    assert obsolete and not any(
        folder in path for folder in obsolete for path in live_files
    )


@pytest.mark.parametrize("key", [["user_id"], []], ids=["keyed", "log"])
def test_small_changes_are_compacted_without_rewriting_large_snapshot(
    spark, tmp_path, key
):
    versioned = ratings_table(spark, tmp_path, key=key, max_changes=2)
    versioned.replace(
        spark.range(50_000).selectExpr("id user_id", "1 movie_id", "0F rating"), 0
    )
    history = [[(user, 1, 0.0) for user in range(10)]]
    for version in range(1, 5):
        new_row, deleted_user = (version % 2, 1, float(version)), version + 2
        deleted_df = table(spark, "ratings", [(deleted_user,)]) if key else None
        versioned.upsert(table(spark, "ratings", [new_row]), version, deleted_df)
        unchanged_rows = [
            row
            for row in history[-1]
            if not key or row[0] not in (new_row[0], deleted_user)
        ]
        history.append(rows_of([*unchanged_rows, new_row]))

    reopened = ratings_table(spark, tmp_path, key=key)
    for version, expected in enumerate(history):
        assert (
            rows_of(reopened.read(before=version + 1).filter("user_id < 10"))
            == expected
        )
    folders = {path.split("/")[-2] for path in reopened.read().inputFiles()}
    assert folders == {"0000000000-snapshot", "0000000004-merged-3"}
    assert not folders & {path.split("/")[-1] for path in reopened.obsolete_folders()}


def test_merge_on_read_supports_aqe_skew_join(spark, tmp_path, as_if_huge):
    versioned = ratings_table(spark, tmp_path, key=["movie_id"])
    columns = ["id user_id", "if(id % 3 = 0, 7, id) movie_id", "0F rating"]
    versioned.replace(spark.range(30_000).selectExpr(*columns), 0)
    versioned.upsert(table(spark, "ratings", [(1, 1, 1.0)]), 1)
    options = {
        settings.SHUFFLE_PARTITIONS: 50,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings.session_options(spark, options):
        df = versioned.read()
        assert len(df.collect()) == 30_000
    assert "skew=true" in get_executed_plan(df)


def test_upsert_is_idempotent_per_version_number(spark, tmp_path):
    log_table = ratings_table(spark, tmp_path)
    log_table.upsert(table(spark, "ratings", [(1, 1, 1.0)]), 0)
    replayed_df = log_table.upsert(table(spark, "ratings", [(2, 2, 2.0)]), 0)
    log_table.upsert(table(spark, "ratings", [(1, 1, 1.0)]), 1)
    assert rows_of(replayed_df) == [(1, 1, 1.0)]
    assert rows_of(log_table.read()) == [(1, 1, 1.0)] * 2


def test_concurrent_writer_cannot_overwrite_committed_version(spark, tmp_path):
    first_writer = ratings_table(spark, tmp_path)
    second_writer = ratings_table(spark, tmp_path)
    first_writer.replace(
        table(spark, "ratings", [(1, 1, 1.0)]), first_writer.next_number()
    )
    with pytest.raises(RuntimeError, match="Another job"):
        second_writer.replace(
            table(spark, "ratings", [(2, 2, 2.0)]), second_writer.next_number()
        )
    assert rows_of(ratings_table(spark, tmp_path).read()) == [(1, 1, 1.0)]


def test_uncommitted_files_are_ignored_and_overwritten(spark, tmp_path):
    versioned = ratings_table(spark, tmp_path)
    table(spark, "ratings", [(9, 9, 0.0)]).write.parquet(
        str(tmp_path / "0000000000-snapshot")
    )
    assert rows_of(versioned.read()) == [] and versioned.next_number() == 0
    versioned.replace(table(spark, "ratings", [(1, 1, 1.0)]), 0)
    assert rows_of(versioned.read()) == [(1, 1, 1.0)]


def test_null_key_rows_bypass_merge_on_read_join(spark, tmp_path):
    versioned = ratings_table(spark, tmp_path, key=["movie_id"], null_keys=False)
    versioned.replace(
        table(spark, "ratings", [(1, None, 1.0), (2, 7, 2.0), (3, 8, 3.0)]), 0
    )
    versioned.upsert(table(spark, "ratings", [(4, 7, 4.0)]), 1)
    assert rows_of(versioned.read()) == [(1, None, 1.0), (3, 8, 3.0), (4, 7, 4.0)]
    plan = get_executed_plan(versioned.read())
    assert "isnull(movie_id" in plan[: plan.index("Join")] and "coalesce" not in plan


def test_data_skipping_returns_all_requested_zones_even_when_sparse(spark, tmp_path):
    versioned = ratings_table(spark, tmp_path, key=["user_id"], zone=col("user_id"))
    versioned.replace(
        spark.range(40_000).selectExpr("id user_id", "1 movie_id", "0F rating"), 0
    )
    for requested_ids in (
        [],
        [5, 6, 900],
        [n * n for n in range(200)],
        range(9000, 20_000),
    ):
        requested_df = table(spark, "ratings", [(user,) for user in requested_ids])
        actual_ids = {row[0] for row in rows_of(versioned.read(near=requested_df))}
        assert actual_ids >= set(requested_ids) and len(actual_ids) <= min(
            100 * len(requested_ids), 20_000
        )


def test_writer_deletes_only_its_own_obsolete_versions(spark, tmp_path):
    ratings_table(spark, tmp_path).replace(table(spark, "ratings", []), 0)
    versioned = ratings_table(spark, tmp_path, max_changes=2)
    for version in range(1, 6):
        versioned.replace(table(spark, "ratings", [(version, 1, 1.0)]), version)
        versioned.retire()
    assert sorted(int(path.name[:10]) for path in tmp_path.glob("0*")) == [0, 3, 4, 5]
    assert rows_of(ratings_table(spark, tmp_path).read(before=4)) == [(3, 1, 1.0)]
