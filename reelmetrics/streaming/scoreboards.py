"""Incremental aggregations of the rating stream. Each batch limits its I/O to affected zones."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    greatest,
    isnull,
    sequence,
    struct,
    unix_date,
    xxhash64,
    zeroifnull,
)

from reelmetrics.operators.catalog import genre_mentions
from reelmetrics.operators.events import latest_event_agg, rating_day
from reelmetrics.operators.movies import (
    MIN_RATINGS,
    movie_totals,
    stats_from_totals,
    top_rated_movies,
)
from reelmetrics.operators.ratings import (
    mean_rating,
    rating_counts,
    rating_totals,
    rating_total_aggs,
    with_rating_shares,
)
from reelmetrics.operators.relational import build_range_filter, top_per_group, total
from reelmetrics.sources.versioned import VersionedTable
from reelmetrics.streaming.job import EventJob, apply_increments

_TOTALS_SCHEMA = "rating_count bigint, rating_sum double"


class RatingDistribution(EventJob):
    """Maintain the count and percentage of each rating value."""

    @cached_property
    def counts(self) -> VersionedTable:
        return self.table(
            "rating_counts", "rating float, rating_count bigint", "rating"
        )

    @cached_property
    def distribution(self) -> VersionedTable:
        return self.table(
            "rating_distribution", "rating float, rating_count bigint, pct double"
        )

    def update(self, new_events: DataFrame, version: int) -> None:
        apply_increments(self.counts, rating_counts(new_events), version)
        self.distribution.replace(with_rating_shares(self.counts.read()), version)

    def result(self) -> DataFrame:
        return self.distribution.read()


class TopRatedMovies(EventJob):
    """Maintain the top-rated movies from historical ratings (read once) and streamed ratings.

    The result is computed from ``contenders``, a candidate set that is an exact prefix of the full
    ranking. An updated movie is a candidate if it ranks no lower than the last one. All movies are
    ranked again only when too few candidates remain to fill the result.
    """

    list_length = 20
    most_contenders = 1000

    @cached_property
    def totals(self) -> VersionedTable:
        schema = f"movie_id bigint, {_TOTALS_SCHEMA}"
        return self.table("movie_totals", schema, "movie_id", zone=col("movie_id"))

    @cached_property
    def contenders(self) -> VersionedTable:
        return self.table(
            "contenders", "movie_id bigint, rating_count bigint, avg_rating double"
        )

    @cached_property
    def leaders(self) -> VersionedTable:
        schema = "movie_id bigint, avg_rating double, rating_count bigint, title string"
        return self.table("top_rated_movies", schema)

    def start_tables(self) -> None:
        if not self.leaders.versions:
            totals = self.totals.upsert(movie_totals(self.stored("ratings")), 0)
            self._publish(self._head(stats_from_totals(totals)), 0)

    def update(self, new_events: DataFrame, version: int) -> None:
        updated_stats = stats_from_totals(
            apply_increments(self.totals, movie_totals(new_events), version)
        )
        previous = self.contenders.read(before=version)
        qualifying = updated_stats.filter(
            _ranking_order() <= total(previous, F.max(_ranking_order()))
        )
        unchanged = previous.join(updated_stats, "movie_id", "left_anti")
        self._publish(
            self._head(unchanged.union(qualifying.select(previous.columns))), version
        )

    def result(self) -> DataFrame:
        return self.leaders.read()

    def _head(self, stats: DataFrame) -> DataFrame:
        eligible = stats.filter(col("rating_count") >= MIN_RATINGS)
        return eligible.orderBy(desc("avg_rating"), "movie_id").limit(
            self.most_contenders
        )

    def _publish(self, candidates: DataFrame, version: int) -> None:
        movies = self.stored("movies")
        stats = candidates
        candidate_movies = movies.join(broadcast(candidates), "movie_id", "left_semi")
        if candidate_movies.count() < self.list_length:
            stats = stats_from_totals(self.totals.read())
            candidate_movies = movies
        self.contenders.replace(self._head(stats), version)
        self.leaders.replace(
            top_rated_movies(stats, candidate_movies, self.list_length), version
        )


def _ranking_order() -> Column:
    """Return a sort key that orders by average rating descending, then by movie ID."""
    return struct((-col("avg_rating")).alias("shortfall"), "movie_id")


class CurrentMovieRatings(EventJob):
    """Maintain each movie's mean rating using only each user's latest rating of it."""

    @cached_property
    def current(self) -> VersionedTable:
        schema = (
            "user_id bigint, movie_id bigint, "
            "newest struct<rated_at: timestamp, event_id: bigint, rating: float>"
        )
        key_columns = ["user_id", "movie_id"]
        return self.table(
            "current_ratings", schema, *key_columns, zone=xxhash64(*key_columns)
        )

    @cached_property
    def scores(self) -> VersionedTable:
        schema = "movie_id bigint, rater_count bigint, replaced_count bigint, rating_sum double"
        return self.table(
            "current_movie_ratings", schema, "movie_id", zone=col("movie_id")
        )

    def update(self, new_events: DataFrame, version: int) -> None:
        """Apply rating deltas to each movie's totals without re-aggregating all of its ratings."""
        key_columns = self.current.key
        batch_keys = new_events.select(key_columns).distinct()
        previous = self.current.read(before=version, among=batch_keys, near=new_events)
        updated_ratings = (
            new_events.groupBy(*key_columns)
            .agg(latest_event_agg(), count("*").alias("event_count"))
            .join(previous.withColumnRenamed("newest", "old"), key_columns, "left")
            .withColumn("newest", greatest("newest", "old"))
            .persist()
        )
        new_rater_count = count_if(isnull("old"))
        deltas = updated_ratings.groupBy("movie_id").agg(
            new_rater_count.alias("rater_count"),
            (F.sum("event_count") - new_rater_count).alias("replaced_count"),
            (F.sum("newest.rating") - zeroifnull(F.sum("old.rating"))).alias(
                "rating_sum"
            ),
        )
        try:
            self.current.upsert(updated_ratings, version)
            apply_increments(self.scores, deltas, version)
        finally:
            updated_ratings.unpersist()

    def result(self) -> DataFrame:
        return self.scores.read().selectExpr(
            "movie_id",
            "rater_count",
            "rating_sum / rater_count AS mean_rating",
            "replaced_count",
        )


class DailyGenreRatings(EventJob):
    """Maintain rating count and mean per genre and UTC event date, including late events."""

    @cached_property
    def days(self) -> VersionedTable:
        schema = f"rating_day date, genre string, {_TOTALS_SCHEMA}"
        zone = unix_date("rating_day")
        return self.table(
            "daily_genre_ratings", schema, "rating_day", "genre", zone=zone
        )

    def update(self, new_events: DataFrame, version: int) -> None:
        """Update genre totals, pre-aggregating by movie and day to avoid join skew."""
        movie_ids = new_events.select("movie_id").distinct()
        movies = self.stored("movies").filter(build_range_filter(movie_ids))
        increments = (
            rating_totals(new_events, rating_day(), "movie_id")
            .join(
                genre_mentions(movies.join(movie_ids, "movie_id", "left_semi")),
                "movie_id",
            )
            .groupBy("rating_day", "genre")
            .agg(*rating_total_aggs())
            .persist()
        )
        try:
            apply_increments(self.days, increments, version)
        finally:
            increments.unpersist()

    def result(self) -> DataFrame:
        return self.days.read().select(
            "rating_day", "genre", "rating_count", mean_rating()
        )


class TrendingMovies(EventJob):
    """Maintain the most-rated movies over a trailing seven-day window for each UTC day."""

    window_days = 7
    list_length = 10

    @cached_property
    def days(self) -> VersionedTable:
        schema = f"rating_day date, movie_id bigint, {_TOTALS_SCHEMA}"
        zone = unix_date("rating_day")
        return self.table(
            "daily_movie_totals", schema, "rating_day", "movie_id", zone=zone
        )

    @cached_property
    def lists(self) -> VersionedTable:
        schema = (
            "last_day date, movie_rank int, movie_id bigint, "
            "rating_count bigint, mean_rating double"
        )
        return self.table("trending_movies", schema, "last_day")

    def update(self, new_events: DataFrame, version: int) -> None:
        """Recompute rankings for windows containing an updated day, reading only nearby days."""
        updated_totals = apply_increments(
            self.days, rating_totals(new_events, rating_day(), "movie_id"), version
        )
        max_offset = self.window_days - 1

        def explode_dates(start_offset: int) -> Column:
            bounds = (
                date_add("rating_day", days) for days in (start_offset, max_offset)
            )
            return explode(sequence(*bounds))

        # Only a few rows per calendar day, regardless of batch size.
        updated_days = updated_totals.select("rating_day").distinct()
        stale_windows = updated_days.select(explode_dates(0).alias("last_day"))
        window_totals = (
            self.days.read(
                near=updated_days.select(explode_dates(-max_offset).alias("rating_day"))
            )
            .withColumn("last_day", explode_dates(0))
            .join(broadcast(stale_windows), "last_day", "left_semi")
            .groupBy("last_day", "movie_id")
            .agg(*rating_total_aggs())
            .select("*", mean_rating())
        )
        order = [desc("rating_count"), "movie_id"]
        ranked = top_per_group(
            window_totals, "last_day", order, self.list_length, "movie_rank"
        )
        self.lists.upsert(ranked, version)

    def result(self) -> DataFrame:
        return self.lists.read()
