"""Stage two: compute eleven report datasets from the stored tables and publish them as CSV."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelmetrics.operators.catalog import genre_distribution
from reelmetrics.operators.consistency import (
    consistency_distribution,
    user_genre_consistency,
)
from reelmetrics.operators.movies import (
    movie_rating_stats,
    stats_from_totals,
    top_rated_movies,
)
from reelmetrics.operators.ratings import (
    rating_distribution,
    rating_total_aggs,
    with_rating_shares,
)
from reelmetrics.operators.relational import filter_not_null, union_all
from reelmetrics.operators.tags import (
    tag_pair_counts,
    tag_rating_preference,
    tags_with_stats,
    top_tags_by_score_band,
)
from reelmetrics.operators.users import (
    preference_coverage,
    top_active_users,
    top_decile_contribution,
    top_user_genre_preference,
    user_activity,
)
from reelmetrics.plans.datasets import DATASETS, control_total, publish_dataset
from reelmetrics.session import run_concurrently
from reelmetrics.sources.scratch import materialize_and_count, materialize_with_metrics
from reelmetrics.sources.tables import read_tables

logger = logging.getLogger(__name__)

PublishedReports = dict[str, DataFrame]
# Writes a DataFrame as the named dataset and returns the written data.
ReportWriter = Callable[[DataFrame, str], DataFrame]


class RatingSummary(NamedTuple):
    """Rating aggregates by user and by movie (both materialized), and by rating value."""

    activity: DataFrame
    stats: DataFrame
    distribution: DataFrame
    rated_movies: int

    @classmethod
    def of(cls, ratings: DataFrame) -> "RatingSummary":
        """Aggregate a ratings table into a summary."""
        stats = movie_rating_stats(ratings, with_sum=True)
        return cls._stored(user_activity(ratings), stats, rating_distribution(ratings))

    def plus(self, ratings: DataFrame) -> "RatingSummary":
        """Return the summary updated with new ``ratings``, without rescanning earlier ones."""
        delta = ratings.withColumns(
            {"rating_count": lit(1), "rating_sum": col("rating")}
        )
        count = F.sum("rating_count").alias("rating_count")
        by_user = union_all([self.activity, delta]).groupBy("user_id").agg(count)
        by_movie = (
            union_all([self.stats, delta]).groupBy("movie_id").agg(*rating_total_aggs())
        )
        by_rating = union_all([self.distribution, delta]).groupBy("rating").agg(count)
        stats = stats_from_totals(by_movie, with_sum=True)
        return self._stored(by_user, stats, with_rating_shares(by_rating))

    @classmethod
    def _stored(
        cls, activity: DataFrame, stats: DataFrame, distribution: DataFrame
    ) -> "RatingSummary":
        results = run_concurrently(
            stats.sparkSession, materialize_and_count, [activity, stats]
        )
        (activity, _), (stats, rated_movie_count) = results
        return cls(activity, stats, distribution, rated_movie_count)


def analyze(spark: SparkSession, tables_dir: str, reports_dir: str) -> DataFrame:
    """Publish all eleven datasets, and return each one's row count and control total."""
    tables = read_tables(spark, tables_dir, "ratings", "movies", "movie_tags")
    published = compute_reports(
        *tables, lambda df, name: publish_dataset(df, reports_dir, name)
    )
    return union_all(
        published[name].agg(
            lit(name).alias("dataset"),
            F.count("*").alias("row_count"),
            control_total(published[name], spec.control).alias("control_total"),
        )
        for name, spec in DATASETS.items()
    )


def compute_reports(
    ratings: DataFrame,
    movies: DataFrame,
    tags: DataFrame,
    store: ReportWriter,
    summary: RatingSummary | None = None,
) -> PublishedReports:
    """Compute all eleven datasets and write them with ``store``.

    The reports run concurrently in four groups. All groups share the ratings ``summary``, which is
    computed here if not provided. Intermediate results shared within a group are computed once.
    """
    job = _ReportPublisher(
        ratings, movies, tags, store, summary or RatingSummary.of(ratings)
    )
    groups = [
        job.movie_reports,
        job.user_reports,
        job.consistency_reports,
        job.distributions,
    ]
    published = {}
    for datasets in run_concurrently(
        ratings.sparkSession, lambda group: group(), groups
    ):
        published |= datasets
    return published


class _ReportPublisher:
    """Publishes the four report groups. Each public method writes and returns one group."""

    def __init__(
        self,
        ratings: DataFrame,
        movies: DataFrame,
        tags: DataFrame,
        store: ReportWriter,
        summary: RatingSummary,
    ):
        self._spark = ratings.sparkSession
        self._ratings = ratings
        self._movies = movies
        self._tags = tags
        self._store = store
        self._summary = summary

    def distributions(self) -> PublishedReports:
        return self._publish(
            rating_distribution=self._summary.distribution,
            genre_distribution=genre_distribution(self._movies),
        )

    def user_reports(self) -> PublishedReports:
        activity = self._summary.activity
        published = self._publish(
            top_active_users=top_active_users(activity),
            top_decile_contribution=top_decile_contribution(activity),
        )
        # Reuse the published ranking, since the preference report covers its top ten users.
        top_users = published["top_active_users"]
        preference = top_user_genre_preference(self._ratings, top_users, self._movies)
        published |= self._publish(top_user_genre_preference=preference)
        coverage = preference_coverage(published["top_user_genre_preference"]).first()
        logger.info(
            "preference coverage: %d of the most active users", coverage.user_count
        )
        return published

    def consistency_reports(self) -> PublishedReports:
        counts = filter_not_null(self._summary.stats, "movie_id").select(
            "movie_id", "rating_count"
        )
        published = self._publish(
            user_genre_consistency=user_genre_consistency(
                self._ratings, self._movies, counts
            )
        )
        return published | self._publish(
            consistency_distribution=consistency_distribution(
                published["user_genre_consistency"]
            )
        )

    def movie_reports(self) -> PublishedReports:
        stats = self._summary.stats.drop("rating_sum")
        rated_movies = self._summary.rated_movies
        enriched_tags, pair_counts = materialize_with_metrics(
            tags_with_stats(self._tags, stats), **tag_pair_counts()
        )
        logger.info("tag audit: %s", pair_counts | {"rated_movies": rated_movies})
        rated_tags = filter_not_null(enriched_tags, "mean_rating")
        return self._publish(
            top_rated_movies=top_rated_movies(stats, self._movies),
            high_score_tags=top_tags_by_score_band(rated_tags, "high"),
            low_score_tags=top_tags_by_score_band(rated_tags, "low"),
            tag_rating_preference=tag_rating_preference(rated_tags),
        )

    def _publish(self, **reports: DataFrame) -> PublishedReports:
        def publish_report(name: str) -> DataFrame:
            return self._store(reports[name], name)

        return dict(
            zip(reports, run_concurrently(self._spark, publish_report, reports))
        )
