"""Naive Bayes classifiers that predict a movie's genre or score band from its tags.

Training is a count aggregation and prediction is a join, so the model is a regular DataFrame and
the tag vocabulary can be any size. Per-label tag frequencies are interpolated with the global ones
(Jelinek-Mercer smoothing), so unseen tag-label pairs do not need to be stored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    col,
    count,
    count_if,
    exp,
    explode,
    get,
    greatest,
    isnull,
    lit,
    log,
    log1p,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from reelmetrics.functions.scores import score_band
from reelmetrics.functions.text import UNKNOWN_GENRE
from reelmetrics.models.learning import is_held_out
from reelmetrics.operators.catalog import catalog_entries
from reelmetrics.operators.movies import movie_rating_stats
from reelmetrics.operators.relational import filter_not_null, total
from reelmetrics.operators.skew import Spread, salted_join
from reelmetrics.operators.tags import tag_sets
from reelmetrics.sources.scratch import materialize

# Rare tags can correlate with high scores by chance. Each candidate strength is the number of uses
# at which a tag's per-label frequency gets the same weight as its global frequency.
_SMOOTHING_STRENGTHS = (3, 10, 30, 100)
_VALIDATION_MODULUS = 4


def predict_missing_genres(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Predict the genre of tagged movies that have none (``missing``) or are ``held_out``."""
    movie_tags = materialize(tag_sets(tags))
    known_genres = array_remove("genres", UNKNOWN_GENRE)
    role = (
        when(size(known_genres) == 0, "missing")
        .when(is_held_out("movie_id"), "held_out")
        .otherwise("training")
    )
    tagged_movies = materialize(
        catalog_entries(movies)
        .join(movie_tags.select("movie_id").distinct(), "movie_id")
        .select("movie_id", known_genres.alias("genres"), role.alias("movie_role"))
    )
    is_train = col("movie_role") == "training"
    examples = tagged_movies.filter(is_train).select(
        "movie_id", explode("genres").alias("label")
    )
    targets = tagged_movies.filter(~is_train).select("movie_id", "movie_role")

    priors = materialize(
        examples.groupBy("label").agg(log(count("*")).alias("log_prior"))
    )
    # A genre with no tag evidence is scored by its prior, so only the largest prior needs checking.
    max_prior = total(priors, F.max(struct(col("log_prior").alias("score"), "label")))
    score = (col("log_prior") + col("evidence")).alias("score")
    best_labels = (
        _tag_log_likelihoods(movie_tags, examples, targets, evidence=lit(1))
        .join(priors, "label")
        .groupBy("movie_id")
        .agg(F.max(struct(score, "label")).alias("best"))
    )
    return targets.join(best_labels, "movie_id", "left").select(
        "movie_id",
        "movie_role",
        greatest("best", max_prior)["label"].alias("predicted_genre"),
    )


def predict_score_band(tags: DataFrame, ratings: DataFrame) -> DataFrame:
    """Predict the probability of a high (vs. low) score for held-out or ``unrated`` tagged movies.

    The smoothing strength is tuned on a validation split of the training movies.
    """
    movie_tags = materialize(tag_sets(tags))
    band = when(isnull("mean_rating"), "unrated").otherwise(score_band("mean_rating"))
    movies = (
        movie_tags.select("movie_id")
        .distinct()
        .join(movie_rating_stats(ratings), "movie_id", "left")
        .select("movie_id", band.alias("actual_band"))
    )
    movies = materialize(filter_not_null(movies, "actual_band"))
    is_train = (col("actual_band") != "unrated") & ~is_held_out("movie_id")
    examples = movies.filter(is_train).toDF("movie_id", "label")
    targets = movies.filter(~is_train)

    is_validation = pmod(xxhash64("movie_id"), _VALIDATION_MODULUS) == 0
    predictions = _predict_high_probabilities(
        movie_tags,
        examples.filter(~is_validation),
        examples.filter(is_validation),
        _SMOOTHING_STRENGTHS,
    )
    error = col("high_probability") - (col("label") == "high").cast("int")
    losses = (
        predictions.groupBy("even_trust").agg(F.round(avg(error * error), 9)).collect()
    )
    best_strength, _ = min(
        sorted(losses), key=lambda row: row[1], default=(_SMOOTHING_STRENGTHS[0], 0)
    )
    return _predict_high_probabilities(
        movie_tags, examples, targets, [best_strength]
    ).drop("even_trust")


def _predict_high_probabilities(
    movie_tags: DataFrame,
    examples: DataFrame,
    targets: DataFrame,
    strengths: Sequence[int],
) -> DataFrame:
    """Return ``targets`` with a ``high_probability`` per smoothing strength (``even_trust``)."""
    is_high = col("label") == "high"
    prior = total(examples, log((count_if(is_high) + 1) / (count_if(~is_high) + 1)))
    weights = {
        f"evidence_{strength}": col("tag_uses") / strength for strength in strengths
    }
    log_ratios = array(
        *(F.sum(col(name) * when(is_high, 1).otherwise(-1)) for name in weights)
    )
    log_likelihoods = _tag_log_likelihoods(movie_tags, examples, targets, **weights)
    movie_log_ratios = log_likelihoods.groupBy("movie_id").agg(
        log_ratios.alias("leanings")
    )
    log_odds = prior + zeroifnull(get("leanings", "place"))
    return (
        targets.join(movie_log_ratios, "movie_id", "left")
        .select("*", posexplode(lit(list(strengths))).alias("place", "even_trust"))
        .select(
            *targets.columns,
            "even_trust",
            _logistic(log_odds).alias("high_probability"),
        )
    )


def _tag_log_likelihoods(
    movie_tags: DataFrame, examples: DataFrame, targets: DataFrame, **weights: Column
) -> DataFrame:
    """Sum the tag log-likelihoods to add to the log prior, per target movie and label.

    ``movie_tags`` has ``movie_id, tag`` and ``examples`` has ``movie_id, label``. Each entry in
    ``weights`` produces a column of the same name. Its value weights a tag's per-label frequency
    relative to its global frequency, and may reference ``tag_uses``.
    """
    movie_spread, tag_spread = Spread.each(movie_tags, "movie_id", "tag")
    counts = materialize(
        movie_spread.join(movie_tags, examples).groupBy("tag", "label").count()
    )
    label_totals = counts.groupBy("label").agg(F.sum("count").alias("label_uses"))
    tag_totals = counts.groupBy("tag").agg(F.sum("count").alias("tag_uses"))
    conditional_freq = col("count") / col("label_uses")
    global_freq = col("tag_uses") / total(counts, F.sum("count"))
    lift = conditional_freq / global_freq
    score_cols = [log1p(weight * lift).alias(name) for name, weight in weights.items()]
    tag_scores = (
        salted_join(counts, label_totals, "label")
        .join(tag_totals, "tag")
        .select("tag", "label", *score_cols)
    )
    return (
        tag_spread.join(movie_spread.join(movie_tags, targets, "left_semi"), tag_scores)
        .groupBy("movie_id", "label")
        .agg(*(F.sum(name).alias(name) for name in weights))
    )


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
