"""Specs for the eleven published datasets: the contract between the analysis and its consumers."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_last,
    length,
    lit,
)

from reelmetrics.sources import files
from reelmetrics.sources.published import publish_csv

_UP, _DOWN = asc_nulls_last, desc_nulls_last


@dataclass(frozen=True)
class DatasetSpec:
    """A dataset's schema, key columns, control total column for the manifest, and sort order."""

    schema: str
    key: list[str]
    control: str
    order: dict[str, Callable[[str], Column]] = field(default_factory=dict)


DATASETS = {
    "rating_distribution": DatasetSpec(
        "rating float, rating_count bigint, pct double",
        key=["rating"],
        control="pct",
        order={"rating": _UP},
    ),
    "top_active_users": DatasetSpec(
        "user_id bigint, rating_count bigint",
        key=["user_id"],
        control="rating_count",
        order={"rating_count": _DOWN, "user_id": _UP},
    ),
    "top_decile_contribution": DatasetSpec(
        "top_user_count bigint, contribution_pct double",
        key=[],
        control="contribution_pct",
    ),
    "top_user_genre_preference": DatasetSpec(
        "user_id bigint, genre string, rating_count bigint",
        key=["user_id", "genre"],
        control="rating_count",
        order={"user_id": _UP, "rating_count": _DOWN, "genre": _UP},
    ),
    "genre_distribution": DatasetSpec(
        "genre string, movie_count bigint, pct double",
        key=["genre"],
        control="movie_count",
        order={"movie_count": _DOWN, "genre": _UP},
    ),
    "top_rated_movies": DatasetSpec(
        "movie_id bigint, avg_rating double, rating_count bigint, title string",
        key=["movie_id"],
        control="avg_rating",
        order={"avg_rating": _DOWN, "movie_id": _UP, "title": _UP},
    ),
    "user_genre_consistency": DatasetSpec(
        "user_id bigint, genre1 string, genre2 string, genre1_avg double, genre2_avg double, "
        "rating_gap double, consistency string",
        key=["user_id"],
        control="rating_gap",
    ),
    "consistency_distribution": DatasetSpec(
        "consistency string, user_count bigint",
        key=["consistency"],
        control="user_count",
    ),
    "high_score_tags": DatasetSpec(
        "tag string, tag_count bigint",
        key=["tag"],
        control="tag_count",
        order={"tag_count": _DOWN, "tag": _UP},
    ),
    "low_score_tags": DatasetSpec(
        "tag string, tag_count bigint",
        key=["tag"],
        control="tag_count",
        order={"tag_count": _DOWN, "tag": _UP},
    ),
    "tag_rating_preference": DatasetSpec(
        "tag string, avg_rating double, movie_count bigint, row_count bigint",
        key=["tag"],
        control="avg_rating",
        order={"avg_rating": _DOWN, "tag": _UP},
    ),
}


def publish_dataset(df: DataFrame, reports_dir: str, name: str) -> DataFrame:
    """Overwrite a dataset's CSV directory. Reading its files in name order preserves row order."""
    order = [direction(column) for column, direction in DATASETS[name].order.items()]
    return publish_csv(
        df.orderBy(*order) if order else df, files.join_path(reports_dir, name)
    )


def control_total(df: DataFrame, column: str) -> Column:
    """Sum a numeric column's values or a string column's lengths, or 0 if there are no values.

    Decimal arithmetic keeps the total independent of how the rows are partitioned across files.
    """
    dtype = dict(df.dtypes)[column]
    value = length(column) if dtype == "string" else col(column)
    as_decimal = value.cast(
        "decimal(38, 18)" if dtype in ("float", "double") else "decimal(20, 0)"
    )
    return coalesce(F.sum(as_decimal).cast("double"), lit(0.0))
