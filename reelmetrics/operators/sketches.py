"""Approximate aggregations using fixed-size sketches that each task builds before the shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
)

from reelmetrics.operators.catalog import genre_mentions
from reelmetrics.operators.events import rating_day, filter_valid_events
from reelmetrics.operators.ratings import drop_null_ids
from reelmetrics.operators.relational import filter_not_null, union_all
from reelmetrics.operators.skew import salted_join
from reelmetrics.operators.tags import non_empty_tags

# HyperLogLog with 2^14 registers takes 16 KB and has a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# A percentile's relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000
# A frequent-items sketch of this size has a count error of at most 0.035% of all rows.
_MAX_TRACKED_TAGS = 10_000
_NUM_MERGE_PARTITIONS = 100


def approx_genre_audience(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the exact rating count and approximate distinct user count per genre."""
    user_movies = drop_null_ids(ratings).select("user_id", "movie_id")
    return (
        salted_join(user_movies, genre_mentions(movies), "movie_id")
        .groupBy("genre")
        .agg(
            count("*").alias("rating_count"),
            hll_sketch_estimate(_user_sketch()).alias("approx_users"),
        )
    )


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Return the exact count of valid events and an HLL sketch of their users per UTC day."""
    return (
        filter_valid_events(events)
        .select("event_id", "user_id", rating_day())
        .distinct()
        .groupBy("rating_day")
        .agg(count("*").alias("rating_count"), _user_sketch().alias("user_sketch"))
    )


def active_users(
    daily_sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct users over trailing windows for each day in :func:`daily_user_sketches`."""
    age = col("age")

    def estimate_users(days: int) -> Column:
        merged_sketch = hll_union_agg(when(age < days, col("user_sketch")))
        return hll_sketch_estimate(merged_sketch).alias(f"users_{days}d")

    per_day = (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
        )
        .groupBy(date_add("rating_day", age).alias("rating_day"))
        .agg(
            F.max(when(age == 0, col("rating_count"))).alias("rating_count"),
            *(estimate_users(days) for days in window_days),
        )
    )
    return filter_not_null(per_day, "rating_count")


def approx_activity_percentiles(
    ratings: DataFrame, levels: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the rating count per user and per movie."""

    def estimate_percentiles(subject: str) -> DataFrame:
        estimates = percentile_approx(
            "count", [level / 100 for level in levels], _PERCENTILE_ACCURACY
        )
        return (
            filter_not_null(ratings, f"{subject}_id")
            .groupBy(f"{subject}_id")
            .count()
            .agg(count("*").alias("subject_count"), estimates.alias("estimates"))
            .select(
                "subject_count",
                posexplode("estimates").alias("place", "approx_ratings"),
            )
            .select(
                lit(subject).alias("subject"),
                get(lit(list(levels)), "place").alias("percentile_level"),
                "subject_count",
                "approx_ratings",
            )
        )

    return union_all([estimate_percentiles("user"), estimate_percentiles("movie")])


def approx_frequent_tags(tags: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every tag with at least ``min_share`` of all uses, and possibly some just below it.

    The long tail of tags is never shuffled: each task builds a frequent-items sketch, and the
    sketches are merged in two stages.
    """
    share_threshold = 0.75 * min_share
    max_results = math.ceil(1 / share_threshold)
    sketch = expr(f"approx_top_k_accumulate(tag, {_MAX_TRACKED_TAGS})")
    combine_sql = f"approx_top_k_combine(summary, {_MAX_TRACKED_TAGS})"
    top_tags = expr(f"approx_top_k_estimate({combine_sql}, {max_results})")
    return (
        non_empty_tags(tags)
        .withColumn("merging_task", pmod(spark_partition_id(), _NUM_MERGE_PARTITIONS))
        .groupBy("merging_task")
        .agg(count("*").alias("uses"), sketch.alias("summary"))
        # Spark cannot merge zero sketches. Grouping by a constant yields no group on empty input.
        .groupBy(lit("all tags"))
        .agg(F.sum("uses").alias("uses"), top_tags.alias("leaders"))
        .select("uses", inline("leaders").alias("tag", "approx_uses"))
        .filter(col("approx_uses") >= col("uses") * share_threshold)
        .drop("uses")
    )


def _user_sketch() -> Column:
    return hll_sketch_agg("user_id", _HLL_LG_CONFIG_K)
