"""Ridge regression that estimates each common tag's effect on a movie's mean rating.

The minimum is unique, and both solvers find it. A small vocabulary is solved in one pass using
the normal equations. A larger one uses the conjugate gradient method on DataFrames, so no
vocabulary-sized structure has to fit on one machine.
"""

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    lit,
    stddev_pop,
    when,
)

from reelmetrics.graph.bipartite import BipartiteGraph, bipartite
from reelmetrics.operators.movies import movie_rating_stats
from reelmetrics.operators.relational import with_row_number, total
from reelmetrics.operators.skew import salted_join
from reelmetrics.operators.tags import MIN_MOVIES, rated_movie_tags
from reelmetrics.sources.scratch import (
    IterationState,
    materialize,
    materialize_and_count,
    materialize_with_metrics,
)

# Maximum number of features supported by MLlib's normal equation solver.
_MAX_DIRECT_TAGS = 4096
# The iterative solver numbers the tags from 1, and fits the intercept as a tag on every movie.
_INTERCEPT = 0
_RESIDUAL_TOLERANCE = 1e-11
_MAX_ITERATIONS = 1000


def tag_rating_effects(
    tags: DataFrame,
    ratings: DataFrame,
    penalty: float = 10.0,
    min_movies: int = MIN_MOVIES,
    max_direct_tags: int = _MAX_DIRECT_TAGS,
) -> DataFrame:
    """Return each common tag's movie count, base rating and predicted rating with only that tag.

    The base rating is the predicted mean for a movie with no common tags. The fit minimizes the
    squared errors over all rated, tagged movies plus ``penalty`` times the squared effects.
    """
    rated = materialize(
        rated_movie_tags(tags, movie_rating_stats(ratings)).select(
            "movie_id", "tag", "mean_rating"
        )
    )
    common, tag_count = materialize_and_count(
        rated.groupBy("tag")
        .agg(count("*").alias("movie_count"))
        .filter(col("movie_count") >= min_movies)
    )
    if not tag_count:
        return _with_baseline_ratings(common, 0.0)
    solve = _solve_directly if tag_count <= max_direct_tags else _solve_iteratively
    return solve(rated, common, penalty).select(
        "tag", "movie_count", "base_rating", "rating_with_tag"
    )


def _with_baseline_ratings(common: DataFrame, mean: float) -> DataFrame:
    return common.withColumns({"base_rating": lit(mean), "rating_with_tag": lit(mean)})


def _solve_directly(rated: DataFrame, common: DataFrame, penalty: float) -> DataFrame:
    """Fit with MLlib and add the ratings to ``common``, which must be small enough to collect."""
    movies, metrics = materialize_with_metrics(
        rated.join(broadcast(common), "tag", "left")
        .groupBy("movie_id", col("mean_rating").alias("label"))
        .agg(collect_list(when(isnotnull("movie_count"), col("tag"))).alias("tags")),
        count=count("*"),
        mean=avg("label"),
        deviation=stddev_pop("label"),
    )
    # A tag on every movie is collinear with the intercept and makes MLlib's equations singular.
    vocabulary = [
        row.tag for row in common.collect() if row.movie_count < metrics["count"]
    ]
    if not vocabulary:
        return _with_baseline_ratings(common, metrics["mean"])
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "tags", "features")
    model = LinearRegression(
        # MLlib averages the errors and expresses the penalty in label standard deviations.
        regParam=penalty * metrics["deviation"] / metrics["count"],
        standardization=False,
        solver="normal",
        predictionCol="rating_with_tag",
    ).fit(vectorizer.transform(movies))
    one_hot_tags = vectorizer.transform(common.withColumn("tags", array("tag")))
    return model.transform(one_hot_tags).withColumn("base_rating", lit(model.intercept))


def _solve_iteratively(
    rated: DataFrame, common: DataFrame, penalty: float
) -> DataFrame:
    """Fit by conjugate gradient and add the ratings to ``common``, which can be any size."""
    common = with_row_number(common, "tag_id")
    features = salted_join(rated, common, "tag").select(
        "movie_id", "mean_rating", "tag_id"
    )
    intercepts = rated.select("movie_id", "mean_rating", lit(_INTERCEPT)).distinct()
    design_matrix = materialize(features.union(intercepts))
    is_intercept = col("tag_id") == _INTERCEPT
    tag_penalty = when(is_intercept, 0.0).otherwise(penalty)
    initial_state = design_matrix.groupBy("tag_id").agg(
        tag_penalty.alias("penalty"),
        (count("*") + tag_penalty).alias("diagonal"),
        lit(0.0).alias("effect"),
        F.sum("mean_rating").alias("residual"),
    )
    with bipartite(design_matrix.drop("mean_rating"), ("movie_id", "tag_id")) as graph:
        effects = _solve_conjugate_gradient(graph, initial_state)
    base_rating = total(effects.filter(is_intercept), F.max("effect"))
    return common.join(effects, "tag_id").withColumns(
        {"base_rating": base_rating, "rating_with_tag": base_rating + col("effect")}
    )


def _solve_conjugate_gradient(graph: BipartiteGraph, state: DataFrame) -> DataFrame:
    """Solve the normal equations with a diagonal (Jacobi) preconditioner, one job per iteration.

    ``state`` has one row per tag. The inner products are collected as metrics while it is written,
    and the next residual norm is derived from them without a second pass.
    """
    residual = col("residual")
    direction = col("direction")
    gram_product = col("image")
    diagonal = col("diagonal")
    inner_products = {
        "error": F.sum(residual * residual / diagonal),
        "curvature": F.sum(direction * gram_product),
        "cross": F.sum(residual * gram_product / diagonal),
        "image_size": F.sum(gram_product * gram_product / diagonal),
    }
    state = state.withColumn("direction", residual / diagonal)
    initial_error = None
    iteration = IterationState()
    for _ in range(_MAX_ITERATIONS):
        state = iteration.advance(_with_gram_product(graph, state), **inner_products)
        metrics = iteration.measured
        error = metrics["error"]
        initial_error = initial_error or error
        if error <= initial_error * _RESIDUAL_TOLERANCE**2:
            return state.select("tag_id", "effect")
        step = error / metrics["curvature"]
        next_error = (
            error - 2 * step * metrics["cross"] + step**2 * metrics["image_size"]
        )
        state = state.withColumns(
            {
                "effect": col("effect") + step * direction,
                "residual": residual - step * gram_product,
            }
        ).withColumn(
            "direction", residual / diagonal + max(next_error, 0) / error * direction
        )
    raise RuntimeError(
        f"The tag effects did not converge in {_MAX_ITERATIONS} iterations."
    )


def _with_gram_product(graph: BipartiteGraph, state: DataFrame) -> DataFrame:
    """Set ``image`` to the regularized Gram matrix times ``direction``, computed matrix-free."""
    movie_sums = (
        graph.along_edges(state.select("tag_id", "direction"), "tag_id")
        .groupBy("movie_id")
        .agg(F.sum("direction").alias("along"))
    )
    tag_sums = (
        graph.along_edges(movie_sums, "movie_id")
        .groupBy("tag_id")
        .agg(F.sum("along").alias("along"))
    )
    return (
        state.join(tag_sums.hint("shuffle_hash"), "tag_id")
        .withColumn("image", expr("along + penalty * direction"))
        .drop("along")
    )
