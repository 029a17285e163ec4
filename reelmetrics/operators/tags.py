"""Tag metrics for movies and ratings. Tags are matched exactly, and empty tags are ignored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    explode,
    log,
)

from reelmetrics.functions.scores import to_hundredths, mean_of_hundredths, score_band
from reelmetrics.operators.catalog import genre_mentions
from reelmetrics.operators.movies import movie_rating_stats, movies_by_score
from reelmetrics.operators.ratings import (
    drop_null_ids,
    mean_rating,
    pair_ratings,
    rating_totals,
    rating_total_aggs,
)
from reelmetrics.operators.relational import (
    filter_not_null,
    top_per_group,
    total,
    union_all,
)
from reelmetrics.operators.skew import Spread, salted_join
from reelmetrics.sources.scratch import materialize

# Minimum number of movies a tag must appear on to count as common and be reported.
MIN_MOVIES = 10


def non_empty_tags(tags: DataFrame) -> DataFrame:
    """Keep rows whose cleaned tag is non-empty, including whitespace-only tags."""
    return tags.filter(col("tag") != "")


def distinct_movie_tags(tags: DataFrame) -> DataFrame:
    """Return distinct ``movie_id, tag`` pairs, including those with a null movie id."""
    return non_empty_tags(tags).select("movie_id", "tag").distinct()


def tag_sets(tags: DataFrame) -> DataFrame:
    """Return distinct ``movie_id, tag`` pairs with a non-null movie id."""
    return distinct_movie_tags(filter_not_null(tags, "movie_id"))


def top_tags_per_movie(tags: DataFrame, top_n: int) -> DataFrame:
    """Return one row per movie with its ``top_n`` most used ``tags``, breaking ties by tag."""
    tag_counts = (
        non_empty_tags(filter_not_null(tags, "movie_id"))
        .groupBy("movie_id", "tag")
        .count()
    )
    return (
        top_per_group(tag_counts, "movie_id", [desc("count"), "tag"], top_n)
        .groupBy("movie_id")
        .agg(collect_list("tag").alias("tags"))
    )


def tags_with_stats(tags: DataFrame, stats: DataFrame) -> DataFrame:
    """Left join :func:`distinct_movie_tags` to rating statistics, null for unrated movies."""
    return Spread.of(tags, "movie_id").join(distinct_movie_tags(tags), stats, "left")


def rated_movie_tags(tags: DataFrame, stats: DataFrame) -> DataFrame:
    """Join each rated movie's distinct tags to its rating statistics."""
    return Spread.of(tags, "movie_id").join(tag_sets(tags), stats)


def top_tags_by_score_band(
    rated_tags: DataFrame, band: str, top_n: int = 10
) -> DataFrame:
    """Return the top tags by movie count in the ``high`` or ``low`` band, breaking ties by tag."""
    return (
        rated_tags.filter(score_band("mean_rating") == band)
        .groupBy("tag")
        .agg(F.count("*").alias("tag_count"))
        .orderBy(desc("tag_count"), "tag")
        .limit(top_n)
    )


def tag_totals(rated_tags: DataFrame) -> DataFrame:
    """Return each tag's ``movie_count`` and its sum of rounded movie means in ``hundredths``."""
    return rated_tags.groupBy("tag").agg(
        F.count("*").alias("movie_count"),
        F.sum(to_hundredths("avg_rating")).alias("hundredths"),
    )


def preference_from_totals(
    totals: DataFrame, min_movies: int = MIN_MOVIES
) -> DataFrame:
    """Return ``tag, avg_rating, movie_count`` for the common tags in :func:`tag_totals`."""
    mean = mean_of_hundredths(col("hundredths"), col("movie_count"))
    return totals.filter(col("movie_count") >= min_movies).select(
        "tag", mean.alias("avg_rating"), "movie_count"
    )


def tag_rating_preference(
    rated_tags: DataFrame, min_movies: int = MIN_MOVIES
) -> DataFrame:
    """Compute the average movie rating for each common tag, weighting all movies equally.

    ``row_count`` is the number of movie-tag pairs in the average, one per movie.
    """
    preference = preference_from_totals(tag_totals(rated_tags), min_movies)
    return preference.withColumn("row_count", col("movie_count"))


def tag_pair_counts() -> dict[str, Column]:
    """Return aggregates that count all rows and rated-movie rows in :func:`tags_with_stats`."""
    return {
        "distinct_movie_tags": F.count("*"),
        "rated_movie_tags": F.count("rating_count"),
    }


def tag_audit(enriched_tags: DataFrame, stats: DataFrame) -> DataFrame:
    """Return :func:`tag_pair_counts` and the number of rated movies as ``stage, row_count``."""
    pair_counts = enriched_tags.agg(
        *(count.alias(stage) for stage, count in tag_pair_counts().items())
    )
    return union_all(
        counts.unpivot([], counts.columns, "stage", "row_count")
        for counts in (pair_counts, stats.agg(F.count("*").alias("rated_movies")))
    )


def tag_score_contrast(
    tags: DataFrame, stats: DataFrame, min_movies: int = MIN_MOVIES
) -> DataFrame:
    """Compute each common tag's odds ratio for high-scoring versus low-scoring movies.

    Adding 0.5 to every count keeps the ratio finite for tags that appear in only one band.
    """
    tags_with_band = Spread.of(tags, "movie_id").join(
        tag_sets(tags), movies_by_score(stats), "left"
    )
    tagged_movies = tags_with_band.select("movie_id", "band").distinct()

    def count_movies(band: str) -> Column:
        return count_if(col("band") == band)

    def compute_odds(band: str) -> Column:
        movie_count = col(f"{band}_count")
        return (movie_count + 0.5) / (
            total(tagged_movies, count_movies(band)) - movie_count + 0.5
        )

    return (
        tags_with_band.groupBy("tag")
        .agg(
            F.count("*").alias("movie_count"),
            count_movies("high").alias("high_count"),
            count_movies("low").alias("low_count"),
        )
        .filter(col("movie_count") >= min_movies)
        .select(
            "tag",
            "high_count",
            "low_count",
            (compute_odds("high") / compute_odds("low")).alias("odds_ratio"),
        )
    )


def movie_tag_relevance(tags: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each movie's top tags by TF-IDF, using distinct taggers as the term frequency."""
    tagger_counts = (
        non_empty_tags(drop_null_ids(tags))
        .groupBy("movie_id", "tag")
        .agg(count_distinct("user_id").alias("tagger_count"))
    )
    total_movies = total(tagger_counts, count_distinct("movie_id"))
    idf = log(total_movies / col("count")).alias("idf")
    idf_by_tag = tagger_counts.groupBy("tag").count().select("tag", idf)
    scored = (
        Spread.of(tags, "tag")
        .join(tagger_counts, idf_by_tag)
        .withColumn("relevance", F.round(col("tagger_count") * col("idf"), 6))
    )
    order = [desc("relevance"), "tag"]
    return top_per_group(scored, "movie_id", order, top_n, "tag_rank").select(
        "movie_id", "tag_rank", "tag", "tagger_count", "relevance"
    )


def genre_tag_profiles(
    tags: DataFrame, movies: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each genre's most overrepresented tags, ranked by actual minus expected movie count.

    The expected count is the tag's share of all tagged movies times the number of tagged movies in
    the genre. ``lift`` is the actual count divided by the expected count.
    """
    movie_tags = materialize(tag_sets(tags))
    tagged_movies = movie_tags.select("movie_id").distinct()
    genres = genre_mentions(movies)
    genre_tag_counts = materialize(
        salted_join(movie_tags, genres, "movie_id")
        .groupBy("genre", "tag")
        .agg(F.count("*").alias("movie_count"))
    )
    genre_counts = (
        tagged_movies.join(genres, "movie_id")
        .groupBy("genre")
        .agg(F.count("*").alias("in_genre"))
    )
    tag_counts = movie_tags.groupBy("tag").agg(F.count("*").alias("with_tag"))
    actual = col("movie_count")
    expected = col("expected")
    overrepresented_tags = (
        salted_join(genre_tag_counts, genre_counts, "genre")
        .join(tag_counts, "tag")
        .withColumn(
            "expected",
            col("with_tag") * col("in_genre") / total(tagged_movies, F.count("*")),
        )
        .filter(actual > expected)
    )
    return top_per_group(
        overrepresented_tags, "genre", [expected - actual, "tag"], top_n, "tag_rank"
    ).select(
        "genre", "tag_rank", "tag", "movie_count", (actual / expected).alias("lift")
    )


def tagger_rating_preference(
    tags: DataFrame, ratings: DataFrame, min_movies: int = MIN_MOVIES
) -> DataFrame:
    """For each common tag, compare its taggers' mean rating with all users' for the same movies."""
    tag_uses = (
        non_empty_tags(drop_null_ids(tags))
        .select("user_id", "movie_id", "tag")
        .distinct()
    )
    movie_tag_totals = (
        Spread.of(tags, "user_id", "movie_id")
        .join(tag_uses, pair_ratings(ratings))
        .groupBy("movie_id", "tag")
        .agg(F.count("*").alias("uses"), F.sum("rating").alias("own_stars"))
    )
    use_count = F.sum("uses")
    return (
        Spread.of(tags, "movie_id")
        .join(movie_tag_totals, movie_rating_stats(ratings))
        .groupBy("tag")
        .agg(
            use_count.alias("use_count"),
            F.count("*").alias("movie_count"),
            (F.sum("own_stars") / use_count).alias("tagger_rating"),
            (F.sum(col("uses") * col("mean_rating")) / use_count).alias("crowd_rating"),
        )
        .filter(col("movie_count") >= min_movies)
    )


def user_tag_preference(
    ratings: DataFrame,
    tags: DataFrame,
    top_n: int = 3,
    tags_per_movie: int = 5,
    min_movies: int = 3,
) -> DataFrame:
    """Return each user's top tags, ranked by their mean rating of movies where it is a top tag."""

    def rank_user_tags(tagged_ratings: DataFrame) -> DataFrame:
        candidates = (
            tagged_ratings.withColumn("tag", explode("tags"))
            .groupBy("user_id", "tag")
            .agg(F.count("*").alias("movie_count"), *rating_total_aggs())
            .filter(col("movie_count") >= min_movies)
            .withColumn("avg_rating", F.round(mean_rating(), 2))
        )
        order = [desc("avg_rating"), desc("movie_count"), "tag"]
        return top_per_group(candidates, "user_id", order, top_n, "tag_rank").select(
            "user_id", "tag_rank", "tag", "avg_rating", "movie_count"
        )

    user_movie_totals = rating_totals(drop_null_ids(ratings), "user_id", "movie_id")
    user_plan, movie_plan = Spread.each(drop_null_ids(ratings), "user_id", "movie_id")
    return user_plan.per_key(
        movie_plan.join(user_movie_totals, top_tags_per_movie(tags, tags_per_movie)),
        rank_user_tags,
    )
