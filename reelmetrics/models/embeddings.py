"""Low-dimensional movie embeddings learned from ratings and tags."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, xxhash64

from reelmetrics.functions.scores import MAX_RATING
from reelmetrics.models.factorization import Objective, comparable_factors, factorize
from reelmetrics.models.learning import with_unit_length
from reelmetrics.models.topics import weighted_tags
from reelmetrics.operators.ratings import pair_ratings
from reelmetrics.operators.relational import union_all
from reelmetrics.sources.scratch import PACKED_IDS, materialize


def movie_embeddings(
    ratings: DataFrame,
    tags: DataFrame,
    rank: int = 16,
    iterations: int = 8,
    tag_weight: float = 0.5,
) -> DataFrame:
    """Return ``movie_id, rater_count, tag_count, embedding`` for movies with a rating or valid tag.

    Users and tags are features in a single matrix, so tags compensate for sparse ratings and vice
    versa. Embeddings are L2-normalized: their dot product is the cosine similarity of the two
    movies' reconstructed rows.
    """
    rating_features = pair_ratings(ratings).select(
        "movie_id",
        # Raw ids compress better than their hashes and are no more likely to collide with a tag hash.
        col("user_id").cast("bigint").alias("feature"),
        ((col("rating") + 1) / MAX_RATING).alias("weight"),
        lit(False).alias("is_tag"),
    )
    tag_features = weighted_tags(tags).select(
        "movie_id",
        xxhash64(lit("tag"), "tag").alias("feature"),
        (col("weight") * tag_weight).alias("weight"),
        lit(True).alias("is_tag"),
    )
    matrix_entries = materialize(union_all([rating_features, tag_features]), PACKED_IDS)
    objective = Objective(rank, confidence=10.0)
    movie_factors, feature_factors = factorize(
        matrix_entries.drop("is_tag"), objective, iterations
    )
    vectors = movie_factors.select(
        "movie_id", comparable_factors(feature_factors, objective).alias("embedding")
    )
    support = matrix_entries.groupBy("movie_id").agg(
        count_if(~col("is_tag")).alias("rater_count"),
        count_if("is_tag").alias("tag_count"),
    )
    embeddings = with_unit_length(vectors, "embedding", rank)
    return support.join(embeddings, "movie_id")
