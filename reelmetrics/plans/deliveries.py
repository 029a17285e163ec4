"""Apply a delivery atomically to all three stored tables and log the resulting report changes.

Each delivery gets a versioned directory with its ratings and tags, the merged catalog and a
snapshot of the reports. A version is visible only once its commit marker exists, so an interrupted
run updates either all tables or none. The marker's name identifies the delivery, which makes
reapplying it idempotent.
"""

import hashlib
import logging
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    explode,
    lit,
    struct,
    to_json,
    when,
    zeroifnull,
)

from reelmetrics.operators.cleaning import clean_ratings, clean_tags
from reelmetrics.operators.merges import prepare_incoming_listings
from reelmetrics.operators.relational import checksum, union_all
from reelmetrics.operators.skew import salted_join
from reelmetrics.plans.analysis import RatingSummary, compute_reports
from reelmetrics.plans.datasets import DATASETS, publish_dataset
from reelmetrics.session import run_concurrently
from reelmetrics.sources import files
from reelmetrics.sources.delivery import read_split_delivery
from reelmetrics.sources.tables import SCHEMAS, read_table, table_path, write_table

logger = logging.getLogger(__name__)

STORED_TABLES = ("ratings", "movies", "movie_tags")
_CHANGE_TYPES = ("added", "removed", "changed")


class DeliveryStore:
    """Versioned tables at ``path``. ``states`` lists the committed directories, oldest first."""

    def __init__(self, spark: SparkSession, path: str):
        markers = files.list_files(spark, files.join_path(path, "_commits"))
        self.states = sorted(posixpath.basename(marker.path) for marker in markers)
        self._spark = spark
        self._path = path
        self._last_summary: RatingSummary | None = None

    def read(self, name: str) -> DataFrame:
        """Read one of the three tables as of the latest committed delivery."""
        return self._table(name, self.states)

    def report(self, name: str, version: int) -> DataFrame:
        """Read a report dataset as of ``version``; version 0 is the initial load."""
        path = table_path(
            files.join_path(self._path, self.states[version], "reports"), name
        )
        return self._spark.read.schema(DATASETS[name].schema).parquet(path)

    def number_of(self, label: str) -> int | None:
        """Return a delivery's version number, or None if it has not been committed."""
        labels = [state.partition("-")[2] for state in self.states]
        return labels.index(label) if label in labels else None

    def commit(self, label: str, **tables: DataFrame) -> None:
        """Commit a version that appends ``ratings`` and ``movie_tags`` and replaces ``movies``.

        Ratings already aggregated by an earlier commit on this instance are not aggregated again.
        """
        state = f"{len(self.states):010d}-{label}"
        folder = files.join_path(self._path, state)
        run_concurrently(
            self._spark, lambda name: write_table(tables[name], folder, name), tables
        )
        ratings, movies, tags = (
            self._table(name, [*self.states, state]) for name in STORED_TABLES
        )
        if self._last_summary is None:
            summary = RatingSummary.of(ratings)
        else:
            summary = self._last_summary.plus(self._table("ratings", [state]))
        reports_dir = files.join_path(folder, "reports")
        reports = compute_reports(
            ratings,
            movies,
            tags,
            lambda df, name: write_table(df, reports_dir, name),
            summary,
        )
        files.write_text(
            self._spark, files.join_path(self._path, "_commits", state), ""
        )
        self.states.append(state)
        self._last_summary = summary._replace(
            distribution=reports["rating_distribution"]
        )

    def _table(self, name: str, states: list[str]) -> DataFrame:
        states_to_read = states[-1:] if name == "movies" else states
        paths = [
            table_path(files.join_path(self._path, state), name)
            for state in states_to_read
        ]
        return self._spark.read.schema(SCHEMAS[name]).parquet(*paths)


def apply_delivery(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Merge the ``*_raw`` tables into the store, republish all reports and log their changes.

    The first run initializes ``store`` from the tables in ``data_dir``. Datasets are published to
    ``reports``, and the before and after rows of every key that differs are written to a table in
    ``changes``. Returns each dataset's row counts before and after, and its counts of added,
    removed and changed keys. Deliveries are identified by content hash, so reapplying one leaves
    the tables unchanged and returns the same result.
    """
    store = DeliveryStore(spark, files.join_path(output_dir, "store"))
    if not store.states:
        store.commit(
            "start",
            **{name: read_table(spark, data_dir, name) for name in STORED_TABLES},
        )

    delivery = read_split_delivery(spark, data_dir)
    checksums = " ".join(run_concurrently(spark, checksum, delivery.values()))
    label = hashlib.sha256(checksums.encode()).hexdigest()[:32]
    if store.number_of(label) is None:
        listings = prepare_incoming_listings(delivery["movies"])
        incoming_ids = listings.select("movie_id").distinct()
        unchanged = salted_join(
            store.read("movies"), incoming_ids, "movie_id", how="left_anti"
        )
        store.commit(
            label,
            ratings=clean_ratings(delivery["ratings"]),
            movie_tags=clean_tags(delivery["tags"]),
            movies=unchanged.unionByName(listings),
        )
    else:
        logger.info("This delivery has been added already.")

    def publish_report(name: str) -> None:
        publish_dataset(
            store.report(name, -1), files.join_path(output_dir, "reports"), name
        )

    run_concurrently(spark, publish_report, DATASETS)
    version = store.number_of(label)
    records = union_all(
        _to_json_records(
            store.report(name, report_version), name, is_new=report_version == version
        )
        for name in DATASETS
        for report_version in (version - 1, version)
    )
    change_log = write_table(
        _build_change_log(records),
        files.join_path(output_dir, "changes"),
        store.states[version],
    )
    return _summary(records, change_log)


def _to_json_records(df: DataFrame, name: str, is_new: bool) -> DataFrame:
    """Serialize a dataset's keys and rows as JSON so that all datasets share one schema."""

    def as_json(*columns: str) -> Column:
        return to_json(struct(*columns), {"ignoreNullFields": "false"})

    return df.select(
        lit(name).alias("dataset"),
        as_json(*DATASETS[name].key).alias("key"),
        as_json(*df.columns).alias("record"),
        lit(is_new).alias("is_new"),
    )


def _build_change_log(records: DataFrame) -> DataFrame:
    """Return before and after counts for each distinct ``record`` of every key that differs."""
    key_window = Window.partitionBy("dataset", "key")
    change_type = (
        when(F.sum("rows_before").over(key_window) == 0, "added")
        .when(F.sum("rows_after").over(key_window) == 0, "removed")
        .when(
            bool_or(col("rows_before") != col("rows_after")).over(key_window), "changed"
        )
    )
    record_counts = records.groupBy("dataset", "key", "record").agg(
        *_row_count_aggregates()
    )
    return record_counts.withColumn("change", change_type).filter("change IS NOT NULL")


def _row_count_aggregates() -> list[Column]:
    is_new = col("is_new")
    return [
        count_if(~is_new).alias("rows_before"),
        count_if(is_new).alias("rows_after"),
    ]


def _summary(records: DataFrame, change_log: DataFrame) -> DataFrame:
    """Summarize row counts and key changes per dataset.

    Only the previous reports are counted; the new row counts are derived from the change log.
    """
    names = change_log.sparkSession.range(1).select(
        explode(lit(list(DATASETS))).alias("dataset")
    )
    row_delta = F.sum(col("rows_after") - col("rows_before")).alias("gained")
    key_deltas = (
        change_log.groupBy("dataset", "key", "change").agg(row_delta).drop("key")
    )
    change_counts = [
        count_if(col("change") == kind).alias(f"{kind}_keys") for kind in _CHANGE_TYPES
    ]
    dfs = [names, records.filter("NOT is_new").select("dataset", "is_new"), key_deltas]
    rows_before = count_if(~col("is_new"))
    rows_after = rows_before + zeroifnull(F.sum("gained"))
    row_counts = [rows_before.alias("rows_before"), rows_after.alias("rows_after")]
    return union_all(dfs).groupBy("dataset").agg(*row_counts, *change_counts)
