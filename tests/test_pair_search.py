"""Compare each code path of co-occurrence counting and set similarity with brute-force results."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from reelmetrics import settings
from reelmetrics.operators import set_similarity
from reelmetrics.operators.associations import similar_movies
from reelmetrics.operators.cooccurrence import cooccurrence
from reelmetrics.sources import scratch
from reelmetrics.sources.scratch import materialize
from tests.support import assert_same_rows, get_executed_plan, rows_of, table


def create_df(spark, rows, *columns):
    return spark.createDataFrame(pa.table(dict(zip(columns, zip(*rows)))))


def random_baskets(seed: int) -> dict[int, dict[int, float]]:
    """Generate 200 small baskets skewed towards a few items, plus eight large baskets."""
    rng, items = random.Random(seed), range(60)
    contents = [
        rng.choices(items, [1 / (item + 1) for item in items], k=8) for _ in range(200)
    ]
    contents += [rng.sample(items, rng.randrange(25, 60)) for _ in range(8)]
    return {
        basket: {item: rng.choice([0.0, 1.5, 4.0]) for item in basket_items}
        for basket, basket_items in enumerate(contents)
    }


@pytest.mark.parametrize("min_shared", [1, 3, 6])
def test_cooccurrence_is_exact_with_duplicates_hot_items_and_large_baskets(
    spark, as_if_huge, min_shared
):
    baskets = random_baskets(min_shared)
    baskets |= {-1 - i: baskets[i % 7 * 34] for i in range(20)}
    products = defaultdict(list)
    for weights in baskets.values():
        for a, b in itertools.combinations(sorted(weights), 2):
            products[a, b].append(weights[a] * weights[b])
    expected = [(*pair, len(values), sum(values)) for pair, values in products.items()]

    rows = [
        (basket, *entry)
        for basket, weights in baskets.items()
        for entry in weights.items()
    ]
    entries = create_df(spark, rows, "basket", "item", "weight")
    result = cooccurrence(entries, entries.select("item").distinct(), min_shared)
    assert_same_rows(
        result.selectExpr(
            "least(item_a, item_b)", "greatest(item_a, item_b)", "shared", "dot"
        ),
        [row for row in expected if row[2] >= min_shared],
    )


def test_large_basket_is_not_exploded_into_five_billion_pairs(spark):
    large_basket = spark.range(100_000).selectExpr("0L AS basket", "id AS item")
    small_baskets = create_df(
        spark, itertools.product([1, 2], [5, 6]), "basket", "item"
    )
    entries = materialize(large_basket.union(small_baskets))
    result = cooccurrence(entries, large_basket.select("item"), 3)
    assert rows_of(result.select("item_a", "item_b", "shared")) == [(5, 6, 3)]


def test_cooccurrence_counts_every_duplicate_basket(spark):
    rows = spark.range(300_000).selectExpr(
        "id div 300 AS basket", "id % 300 AS item", "2D weight"
    )
    result = cooccurrence(materialize(rows), spark.range(300).toDF("item"), 1000)
    assert rows_of(result.groupBy("shared", "dot").count()) == [
        (1000, 4000.0, 300 * 299 // 2)
    ]


def test_all_pairs_are_not_materialized_when_users_rate_every_movie(spark, monkeypatch):
    rating_matrix = np.random.default_rng(1).integers(1, 11, (5, 400)) / 2
    sizes, original = [], scratch._Written
    monkeypatch.setattr(
        scratch, "_Written", lambda *args: sizes.append(args[1]) or original(*args)
    )
    rows = [
        (user, movie, rating) for (user, movie), rating in np.ndenumerate(rating_matrix)
    ]
    with settings.session_options(spark, {settings.MAX_LIST_LENGTH: 100}):
        result = similar_movies(table(spark, "ratings", rows))
    plan = get_executed_plan(result)
    assert (
        max(sizes) == rating_matrix.size
        and "Join" not in plan[: plan.index("posexplode")]
    )

    gram = rating_matrix.T @ rating_matrix
    exact = gram / np.sqrt(np.outer(gram.diagonal(), gram.diagonal())) - 2 * np.eye(400)
    cosines = np.floor(exact * 1e6 + 0.5) / 1e6
    nearest = np.argsort(-cosines, kind="stable")[:, :10]
    expected = [
        (a, rank + 1, b, 5, cosines[a, b]) for (a, rank), b in np.ndenumerate(nearest)
    ]
    assert_same_rows(result, expected)


def random_sets(seed: int) -> dict[int, set[int]]:
    """Generate sets of 3 to 110 tokens, with duplicates and variants of varying similarity."""
    rng = random.Random(seed)
    tokens = range(300)
    sets = []
    for size in [*range(4, 30), *range(30, 160, 12)]:
        original = set(
            rng.choices(tokens, [1 / (token + 2) for token in tokens], k=size)
        )
        sets += [original] * rng.choice([1, 1, 3])
        for fraction in (0.3, 0.5, 0.7, 0.9):
            subset = rng.sample(sorted(original), round(len(original) * fraction))
            sets.append({*subset, *rng.sample(tokens, rng.choice([0, 0, size // 5]))})
    return dict(enumerate(sets))


@pytest.mark.parametrize(
    ("min_jaccard", "crowd"), [(0.5, 0), (0.3, 10), (0.8, 0), (1.0, 300)]
)
def test_similar_sets_are_exact_with_long_signatures_and_split_sets(
    spark, as_if_huge, monkeypatch, min_jaccard, crowd
):
    monkeypatch.setattr(set_similarity, "_CROWD", crowd)
    sets = random_sets(crowd)
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in itertools.combinations(
            [key for key in sets if len(sets[key]) >= 5], 2
        )
    ]
    members = create_df(
        spark, [(key, token) for key in sets for token in sets[key]], "a", "b"
    )
    assert_same_rows(
        set_similarity.similar_sets(members, 5, min_jaccard),
        [row for row in expected if row[3] >= min_jaccard],
    )
