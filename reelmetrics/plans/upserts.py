"""Jobs that incrementally update a stored table.

Each job initializes its table from the data directory on the first run and commits one version per
merge, so an interrupted run leaves either the previous version or the new one.
"""

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from reelmetrics.operators import merges
from reelmetrics.operators.cleaning import clean_ratings
from reelmetrics.operators.movies import movie_totals
from reelmetrics.operators.ratings import mean_rating
from reelmetrics.operators.relational import checksum
from reelmetrics.sources import files
from reelmetrics.sources.scratch import materialize_and_count
from reelmetrics.sources.tables import SCHEMAS, read_table
from reelmetrics.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

_TOTALS_SCHEMA = (
    "movie_id bigint, rating_count bigint, rating_sum double, "
    "new_count bigint, previous_mean double"
)


def upsert_catalog(spark: SparkSession, data_dir: str, store_dir: str) -> DataFrame:
    """Upsert the listings in ``movies_raw`` by movie id and return the catalog.

    The catalog is joined far more often than it is updated, so every merge writes a full snapshot.
    """
    table = _load_or_init_table(
        spark, data_dir, store_dir, "movies", key=["movie_id"], max_changes=1
    )
    listings = merges.prepare_incoming_listings(
        read_table(spark, data_dir, "movies_raw")
    )
    _upsert_batch(table, merges.with_row_status(listings, table.read(), "movie_id"))
    return _with_row_status(table)


def upsert_ratings(spark: SparkSession, data_dir: str, store_dir: str) -> DataFrame:
    """Upsert ``rating_events`` into the stored ratings and return the updated table.

    The table tracks each rating's source event, and a merge writes only newer events. The feed
    therefore only needs the events since the last run, and stale or duplicate events are ignored.
    """
    key = ["user_id", "movie_id"]
    event_cols = {"rated_at": "timestamp", "event_id": "bigint"}
    table = _load_or_init_table(
        spark, data_dir, store_dir, "ratings", event_cols, key=key
    )
    events = read_table(spark, data_dir, "rating_events")
    upserts, upsert_count = materialize_and_count(
        merges.get_rating_upserts(events, table.read())
    )
    if upsert_count:
        _upsert_batch(table, upserts)
    return _with_row_status(table).drop(*event_cols)


def update_movie_stats(
    spark: SparkSession, data_dir: str, store_dir: str, delivery_id: str | None = None
) -> DataFrame:
    """Merge ``ratings_raw`` into the stored per-movie totals, unless it was already applied.

    Historical ratings are read only on the first run. A delivery is identified by ``delivery_id``,
    falling back to its checksum. This idempotency key is committed atomically with the new totals.
    """
    table = VersionedTable(
        spark, files.join_path(store_dir, "movie_totals"), _TOTALS_SCHEMA
    )
    if not table.versions:
        initial_cols = {"new_count": lit(0), "previous_mean": mean_rating()}
        totals = movie_totals(read_table(spark, data_dir, "ratings"))
        table.replace(totals.withColumns(initial_cols), 0)

    delivery = read_table(spark, data_dir, "ratings_raw")
    label = hashlib.sha256((delivery_id or checksum(delivery)).encode()).hexdigest()[
        :32
    ]
    if any(version.label == label for version in table.versions):
        logger.info("This delivery has been counted already.")
    else:
        merged_totals = merges.merge_into_totals(table.read(), clean_ratings(delivery))
        table.replace(merged_totals, table.next_number(), label)
    return table.read().select(
        "movie_id", "rating_count", "new_count", "previous_mean", mean_rating()
    )


def _load_or_init_table(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    name: str,
    metadata_cols: dict[str, str] | None = None,
    **table_options,
) -> VersionedTable:
    """Load or initialize a versioned table that tracks each row's merge version and status.

    ``metadata_cols`` maps additional metadata columns to their types. All metadata columns are null
    for rows from the initial load.
    """
    metadata_cols = {
        "row_status": "string",
        "merged_in": "int",
        **(metadata_cols or {}),
    }
    schema = ", ".join([SCHEMAS[name], *map(" ".join, metadata_cols.items())])
    path = files.join_path(store_dir, name)
    table = VersionedTable(spark, path, schema, null_keys=False, **table_options)
    if not table.versions:
        null_cols = {
            column: lit(None).cast(dtype) for column, dtype in metadata_cols.items()
        }
        table.replace(read_table(spark, data_dir, name).withColumns(null_cols), 0)
    return table


def _upsert_batch(table: VersionedTable, incoming: DataFrame) -> None:
    version = table.next_number()
    table.upsert(incoming.withColumn("merged_in", lit(version)), version)


def _with_row_status(table: VersionedTable) -> DataFrame:
    """Read the table with ``row_status`` showing how the latest merge affected each row."""
    is_latest = col("merged_in") == table.next_number() - 1
    status = when(is_latest, col("row_status")).otherwise("kept")
    return table.read().withColumn("row_status", status).drop("merged_in")
