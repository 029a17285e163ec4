"""Movie and tag associations, computed exactly with :mod:`.cooccurrence`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    get,
    greatest,
    inline,
    least,
    monotonically_increasing_id,
    posexplode,
    rint,
    sort_array,
    sqrt,
    struct,
    zeroifnull,
)

from reelmetrics.functions.scores import HIGH_SCORE
from reelmetrics.operators.cooccurrence import cooccurrence
from reelmetrics.operators.movies import MIN_RATINGS
from reelmetrics.operators.ratings import liked_pairs, pair_ratings
from reelmetrics.operators.relational import top_per_group, total, union_all
from reelmetrics.operators.skew import Spread, salted_join, estimate_num_partitions
from reelmetrics.operators.tags import MIN_MOVIES, tag_sets
from reelmetrics.sources.scratch import materialize, materialize_split

NEIGHBOURS = 10
MIN_COMMON_RATERS = 5
_SIMILARITY_DECIMALS = 6
# Similarities are summed as scaled integers so that the result does not depend on row order.
_SIMILARITY_SCALE = 10**_SIMILARITY_DECIMALS
# Offsets floating-point summation error, which can leave a cosine just below a rounding midpoint.
_ROUND_HALF_UP_FACTOR = 1 + 1e-14


def tag_cooccurrence(tags: DataFrame, min_movies: int = MIN_MOVIES) -> DataFrame:
    """Return tag pairs that share at least ``min_movies`` movies, with Jaccard index and lift."""
    entries = materialize(tag_sets(tags).toDF("basket", "item"))
    num_movies = total(entries, count_distinct("basket"))
    shared_count = col("shared")
    count_a = col("baskets_a")
    count_b = col("baskets_b")
    return cooccurrence(
        entries, _frequent_items(entries, min_movies), min_movies
    ).select(
        least("item_a", "item_b").alias("tag_a"),
        greatest("item_a", "item_b").alias("tag_b"),
        shared_count.alias("movie_count"),
        (shared_count / (count_a + count_b - shared_count)).alias("jaccard"),
        _lift(num_movies, count_a, count_b).alias("lift"),
    )


def similar_movies(
    ratings: DataFrame,
    count: int = NEIGHBOURS,
    min_common_raters: int = MIN_COMMON_RATERS,
) -> DataFrame:
    """Return each movie's nearest neighbours by cosine similarity of ratings over all users."""
    return _find_nearest_neighbours(
        materialize(_to_basket_entries(pair_ratings(ratings))), count, min_common_raters
    )


def neighbour_recommendations(
    ratings: DataFrame,
    count: int = 5,
    neighbours: int = NEIGHBOURS,
    min_common_raters: int = MIN_COMMON_RATERS,
    one_per_pair: bool = False,
) -> DataFrame:
    """Return each user's top unrated movies, ranked by summed similarity to the movies they like.

    Set ``one_per_pair`` if ``ratings`` is already the materialized output of :func:`pair_ratings`.
    """
    entries = _to_basket_entries(ratings if one_per_pair else pair_ratings(ratings))
    is_liked = zeroifnull("weight") >= HIGH_SCORE
    if one_per_pair:
        splits = [entries.filter(is_liked), entries.filter(~is_liked)]
    else:
        entries, *splits = materialize_split(entries, is_liked)
    likes, non_likes = (
        split.drop("weight").toDF("user_id", "movie_id") for split in splits
    )
    scaled_score = (
        rint(col("similarity_score") * _SIMILARITY_SCALE).cast("int").alias("units")
    )
    neighbour_lists = (
        _find_nearest_neighbours(entries, neighbours, min_common_raters)
        .groupBy("movie_id")
        .agg(collect_list(struct("similar_movie_id", scaled_score)).alias("near"))
        .selectExpr(
            "movie_id", "near.similar_movie_id AS near_ids", "near.units AS near_units"
        )
    )
    # The neighbour search already detected this table's hot keys, so no extra scan is needed.
    basket_spread, item_spread = Spread.each(entries, "basket", "item")
    user_spread = basket_spread.renamed("user_id")
    movie_spread = item_spread.renamed("movie_id")
    rated_with_neighbours = union_all(
        [
            movie_spread.join(
                likes,
                materialize(neighbour_lists),
                "left",
                estimate_num_partitions(entries),
            ),
            non_likes,
        ]
    )

    def rank_candidates(df: DataFrame) -> DataFrame:
        order = [desc("score"), "movie_id"]
        ranked = top_per_group(
            _score_unrated_neighbours(df), "user_id", order, count, "movie_rank"
        )
        return ranked.select(
            "user_id", "movie_rank", "movie_id", "score", "source_count"
        )

    return user_spread.per_key(
        rated_with_neighbours,
        rank_candidates,
        estimate_num_partitions(entries, 1 + neighbours / 2),
    )


def movies_liked_together(
    ratings: DataFrame, min_users: int = MIN_RATINGS
) -> DataFrame:
    """Return all movie pairs and triples liked by at least ``min_users`` users, with their lift.

    A frequent triple consists of two frequent pairs that share a base movie and enough users, so
    triples come from a second co-occurrence pass. The less liked movie of a pair is its base,
    which avoids joining a popular movie's likes to every pair that contains it.
    """
    likes = materialize(
        liked_pairs(ratings)
        .toDF("basket", "item")
        .withColumn("like_id", monotonically_increasing_id())
    )
    pair_counts = cooccurrence(
        likes.drop("like_id"), _frequent_items(likes, min_users), min_users
    )
    movie_a, movie_b = (
        struct(col(f"baskets_{side}").alias("likers"), col(f"item_{side}").alias("id"))
        for side in "ab"
    )
    pairs = materialize(
        pair_counts.select(
            monotonically_increasing_id().alias("pair_id"),
            least(movie_a, movie_b).alias("base"),
            greatest(movie_a, movie_b).alias("other"),
            "shared",
        )
    )
    triples = cooccurrence(
        materialize(_liked_pairs_by_base(likes, pairs)),
        pairs.select(col("pair_id").alias("item"), "base", "other"),
        min_users,
    )
    num_users = total(likes, count_distinct("basket"))

    def summarize_itemsets(itemsets: DataFrame, *movie_cols: str) -> DataFrame:
        ids = sort_array(array(*(f"{column}.id" for column in movie_cols)))
        return itemsets.select(
            *(
                get(ids, index).alias(f"movie_{suffix}")
                for index, suffix in enumerate("abc")
            ),
            col("shared").alias("user_count"),
            _lift(num_users, *(col(f"{column}.likers") for column in movie_cols)).alias(
                "lift"
            ),
        )

    return summarize_itemsets(pairs, "base", "other").union(
        summarize_itemsets(triples, "base_a", "other_a", "other_b")
    )


def _score_unrated_neighbours(rated_with_neighbours: DataFrame) -> DataFrame:
    """Sum the similarity scores per user and unrated candidate movie.

    Each rating also emits its own movie with a null similarity. This flags the movie as rated in
    the same aggregation and avoids an anti-join against all ratings.
    """
    movie_ids = array_append(coalesce("near_ids", array()), col("movie_id"))
    scaled_score = get("near_units", "place")
    return (
        rated_with_neighbours.select(
            "user_id", "near_units", posexplode(movie_ids).alias("place", "movie_id")
        )
        .groupBy("user_id", "movie_id")
        .agg(
            (F.sum(scaled_score) / _SIMILARITY_SCALE).alias("score"),
            F.count("*").alias("source_count"),
            bool_or(scaled_score.isNull()).alias("is_rated"),
        )
        .filter("NOT is_rated")
    )


def _liked_pairs_by_base(likes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Build one basket per like: the frequent pairs with that base movie that the user likes."""
    extensions = pairs.select(
        col("base.id").alias("item"), col("other.id").alias("other_id"), "pair_id"
    )
    other_likes = likes.select("basket", col("item").alias("other_id"))
    return (
        salted_join(likes, extensions, "item")
        .join(other_likes, ["basket", "other_id"], "left_semi")
        .select(col("like_id").alias("basket"), col("pair_id").alias("item"))
    )


def _to_basket_entries(ratings: DataFrame) -> DataFrame:
    """Rename the columns of :func:`pair_ratings` so that users are baskets and movies are items."""
    return ratings.toDF("basket", "item", "weight")


def _find_nearest_neighbours(
    entries: DataFrame, count: int, min_common_raters: int
) -> DataFrame:
    """Compute :func:`similar_movies` from the materialized output of :func:`_to_basket_entries`.

    Each movie's rating vector is L2-normalized, so the dot product equals the cosine similarity.
    """
    l2_norm = sqrt(F.sum(col("weight") * col("weight"))).alias("length")
    movies = materialize(_frequent_items(entries, min_common_raters, l2_norm))
    norms = movies.filter(col("length") > 0).select("item", "length")
    cosine = col("dot") * _ROUND_HALF_UP_FACTOR
    directed_pairs = [
        struct(col(src).alias("movie_id"), col(dst).alias("similar_movie_id"))
        for src, dst in [("item_a", "item_b"), ("item_b", "item_a")]
    ]
    similarities = (
        cooccurrence(
            entries, None, min_common_raters, norms, movies.select("item", "baskets")
        )
        .withColumn("similarity_score", F.round(cosine, _SIMILARITY_DECIMALS))
        .filter(col("similarity_score") > 0)
        .withColumnRenamed("shared", "common_raters")
        .select(inline(array(*directed_pairs)), "common_raters", "similarity_score")
    )
    order = [desc("similarity_score"), "similar_movie_id"]
    return top_per_group(
        similarities, "movie_id", order, count, "neighbour_rank"
    ).select(
        "movie_id",
        "neighbour_rank",
        "similar_movie_id",
        "common_raters",
        "similarity_score",
    )


def _frequent_items(
    entries: DataFrame, min_baskets: int, *extra_aggs: Column
) -> DataFrame:
    """Return items in at least ``min_baskets`` baskets, as only these can form frequent pairs."""
    return (
        entries.groupBy("item")
        .agg(F.count("*").alias("baskets"), *extra_aggs)
        .filter(col("baskets") >= min_baskets)
    )


def _lift(num_baskets: Column, *item_counts: Column) -> Column:
    """Return an itemset's ``shared`` count divided by the count expected under independence."""
    lift = col("shared") / num_baskets
    for count in item_counts:
        lift = lift / (count / num_baskets)
    return lift
