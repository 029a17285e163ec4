"""Evaluate personalized recommendations against a popularity baseline on held-out likes."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from reelmetrics.functions.scores import HIGH_SCORE
from reelmetrics.models.learning import is_held_out
from reelmetrics.models.recommendations import most_liked_unrated
from reelmetrics.operators.associations import neighbour_recommendations
from reelmetrics.operators.ratings import pair_ratings
from reelmetrics.operators.relational import total, union_all
from reelmetrics.sources.scratch import PACKED_IDS, materialize


def recommendation_accuracy(ratings: DataFrame, k: int = 5) -> DataFrame:
    """Return precision and recall for the ``neighbours`` recommender and ``most_liked`` baseline.

    Each is trained on 80% of the rated pairs and recommends ``k`` movies per user. A hit is a
    recommendation the user likes in the held-out 20%. Only users with a held-out like are evaluated.
    """
    pairs = materialize(pair_ratings(ratings), PACKED_IDS)
    is_test = is_held_out("user_id", "movie_id")
    train_pairs = pairs.filter(~is_test)
    test_likes = pairs.filter(is_test & (col("rating") >= HIGH_SCORE))
    recommenders = {
        "neighbours": partial(neighbour_recommendations, one_per_pair=True),
        "most_liked": most_liked_unrated,
    }
    recommendations = union_all(
        recommend(train_pairs, k).select(
            lit(name).alias("recommender"), "user_id", "movie_id"
        )
        for name, recommend in recommenders.items()
    )
    # Both sides of the user_id join have few rows per user, so it cannot be skewed.
    return (
        recommendations.join(
            test_likes.select("user_id").distinct(), "user_id", "left_semi"
        )
        .join(test_likes, ["user_id", "movie_id"], "left")
        .groupBy("recommender")
        .agg(count("*").alias("suggestion_count"), count("rating").alias("hit_count"))
        .withColumn("precision", col("hit_count") / col("suggestion_count"))
        .withColumn("recall", col("hit_count") / total(test_likes, count("*")))
    )
