"""Topic modeling of tags by non-negative factorization (NMF) of the movie-by-tag matrix.

Movies and tags both stay distributed, so the vocabulary does not need to be truncated.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    lit,
    log1p,
    posexplode,
    sort_array,
    struct,
)

from reelmetrics.functions.text import UNKNOWN_TAG, normalize_title
from reelmetrics.models.factorization import Objective, factorize
from reelmetrics.operators.relational import filter_not_null, top_per_group, total
from reelmetrics.operators.skew import Spread
from reelmetrics.sources.scratch import materialize

_TAGS_PER_LABEL = 5
# Added to every loading so that a movie with all-zero factors gets the average topic distribution.
_MIN_LOADING = 1e-9


class Topics(NamedTuple):
    """The top tags per topic (``themes``) and the topic weights per movie (``mixes``)."""

    themes: DataFrame
    mixes: DataFrame


def weighted_tags(tags: DataFrame) -> DataFrame:
    """Return TF-IDF ``movie_id, tag, weight`` rows for normalized, non-placeholder tags."""
    normalized = filter_not_null(tags, "movie_id").select(
        "movie_id", normalize_title("tag").alias("tag")
    )
    tag_counts = materialize(
        normalized.filter(~col("tag").isin("", UNKNOWN_TAG))
        .groupBy("movie_id", "tag")
        .count()
    )
    num_movies = total(tag_counts, count_distinct("movie_id"))
    idf = (
        tag_counts.groupBy("tag")
        .count()
        .select("tag", log1p(num_movies / col("count")).alias("idf"))
    )
    return (
        Spread.of(tag_counts, "tag")
        .join(tag_counts, idf)
        .select("movie_id", "tag", (log1p("count") * col("idf")).alias("weight"))
    )


def tag_topics(tags: DataFrame, count: int = 20, iterations: int = 10) -> Topics:
    """Fit ``count`` topics and assign each tagged movie topic weights that sum to 1.

    A movie with only blank or placeholder tags gets the average topic distribution.
    """
    objective = Objective(count, confidence=4.0, nonnegative=True)
    fitted_factors, tag_factors = factorize(
        materialize(weighted_tags(tags)), objective, iterations
    )
    movie_factors = (
        filter_not_null(tags, "movie_id")
        .select("movie_id")
        .distinct()
        .join(fitted_factors, "movie_id", "left")
        .withColumn("factors", coalesce("factors", array_repeat(lit(0.0), count)))
    )
    loadings = posexplode("factors").alias("topic_id", "loading")
    tag_loadings = materialize(tag_factors).select("tag", loadings)
    masses = tag_loadings.groupBy("topic_id").agg(
        (F.sum("loading") + _MIN_LOADING).alias("mass")
    )
    top_tags = (
        top_per_group(
            tag_loadings, "topic_id", [desc("loading"), "tag"], _TAGS_PER_LABEL
        )
        .groupBy("topic_id")
        .agg(sort_array(collect_list(struct("place", "tag")))["tag"].alias("tags"))
        .select("topic_id", array_join("tags", ", ").alias("topic_tags"))
    )
    topics = materialize(top_tags.join(masses, "topic_id"))

    contribution = (col("loading") + _MIN_LOADING) * col("mass")
    weight = contribution / F.sum(contribution).over(Window.partitionBy("movie_id"))
    topic_weights = (
        movie_factors.select("movie_id", loadings)
        .join(broadcast(topics), "topic_id")
        .select("movie_id", "topic_id", "topic_tags", weight.alias("weight"))
    )
    return Topics(topics.drop("mass"), topic_weights)
