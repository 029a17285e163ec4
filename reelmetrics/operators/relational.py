"""Helpers for totals, unions and ranking that avoid cross joins and single-partition sorts."""

import heapq
import itertools
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    isnull,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from reelmetrics.sources.scratch import materialize

SortOrder = Sequence[Column | str]

_MAX_LISTED_VALUES = 10_000
_MAX_RANGES = 64


def total(rows: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate of ``rows`` as a scalar subquery usable in any other DataFrame."""
    return rows.agg(aggregate).scalar()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda rows, df: rows.unionByName(df, allowMissingColumns=True), dfs)


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    return rows.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def most_frequent(value_column: str, count_column: str) -> Column:
    """Aggregate to the value with the highest count, breaking ties by the smallest value."""
    return min_by(value_column, struct(-col(count_column), value_column))


def top_per_group(
    rows: DataFrame,
    group_column: str,
    order: SortOrder,
    limit: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_column``.

    Spark also applies row-number limits of up to 1000 before the shuffle, so each task shuffles at
    most ``limit`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(group_column).orderBy(*order))
    return rows.withColumn(rank_column, row_number).filter(col(rank_column) <= limit)


def with_row_number(rows: DataFrame, column: str) -> DataFrame:
    """Add consecutive row numbers starting at 1, following the input order if it is sorted.

    Rows are materialized with their partition id and position. Per-partition offsets, derived from
    a small table of cumulative partition sizes, then convert the positions to global row numbers.
    """
    indexed = materialize(
        rows.withColumns(
            {"_block": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
    )
    partition_stats = indexed.groupBy("_block").agg(
        F.count("*").alias("size"), F.max("_position").alias("last_position")
    )
    last_row_number = F.sum("size").over(Window.orderBy("_block"))
    offsets = partition_stats.select(
        "_block", (last_row_number - col("last_position")).alias("_shift")
    )
    return indexed.join(broadcast(offsets), "_block").select(
        *rows.columns, (col("_position") + col("_shift")).alias(column)
    )


def checksum(rows: DataFrame) -> str:
    """Compute a checksum that is independent of row order and file layout."""
    row_hash = xxhash64(*rows.columns, *(isnull(column) for column in rows.columns))
    count, hash_sum = rows.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(28, 0)"))
    ).first()
    return f"{count}:{hash_sum}"


def build_range_filter(values: DataFrame) -> Column:
    """Build a predicate matching every value of a single integer column, with few false positives.

    It consists of a bounded number of ranges, which Parquet uses to skip row groups and pages.
    """
    (column,) = values.columns
    values = filter_not_null(values, column).distinct()
    sorted_values = sorted(row[0] for row in values.take(_MAX_LISTED_VALUES + 1))
    if len(sorted_values) > _MAX_LISTED_VALUES:
        return col(column).between(*values.agg(F.min(column), F.max(column)).first())
    gaps = [pair for pair in itertools.pairwise(sorted_values) if pair[1] - pair[0] > 1]
    widest_gaps = sorted(
        heapq.nlargest(_MAX_RANGES - 1, gaps, key=lambda pair: pair[1] - pair[0])
    )
    bounds = [*sorted_values[:1], *itertools.chain(*widest_gaps), *sorted_values[-1:]]
    ranges = [
        f"{column} >= {low} AND {column} <= {high}"
        for low, high in zip(bounds[::2], bounds[1::2])
    ]
    return expr(" OR ".join(ranges) or "false")
