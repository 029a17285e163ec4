"""Exact co-occurrence counts for item pairs that share a minimum number of baskets.

Computes the self-product of the sparse basket-by-item matrix row by row. The basket suffix after
each item is shuffled to that item's task, which counts the item's partners and emits only those
that meet the threshold. The many infrequent pairs are never shuffled or materialized. Partner lists
of integer items are compressed for the shuffle by :mod:`.pair_tallies`.

Three kinds of skew are handled separately, without dropping any qualifying pair:

* *Duplicate* regular baskets are processed once and weighted by their number of copies.
* A *hot item* sorts last in every basket, so its pairs are counted by its partners' tasks. Pairs of
  two hot items are salted, and their partial counts are summed.
* A *large basket*, e.g. from an account that rated the whole catalog, is not expanded into all its
  pairs. For an item in fewer than ``min_shared`` large baskets, those baskets are deferred. They
  cannot meet the threshold on their own, so every qualifying pair still becomes a candidate, and
  their contribution is looked up for the candidates only. The other items in large baskets, the
  *frequent* items, may all qualify with each other. Their pairs are counted in full and emitted
  with final counts, so they need not be materialized or joined.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from reelmetrics import settings
from reelmetrics.operators.pair_tallies import count_item_pairs
from reelmetrics.operators.relational import union_all
from reelmetrics.operators.skew import SALT_COLUMN, Spread, estimate_num_partitions
from reelmetrics.sources.scratch import materialize, materialize_split


def cooccurrence(
    entries: DataFrame,
    items: DataFrame | None,
    min_shared: int,
    norms: DataFrame | None = None,
    item_counts: DataFrame | None = None,
) -> DataFrame:
    """Return each item pair that shares at least ``min_shared`` baskets, once, in either order.

    ``entries`` is a materialized table of distinct ``basket, item`` rows with optional ``weight``.
    ``items`` has one row per ``item`` to include, or is None to include all. If ``norms``, a
    materialized ``item, length`` table, is given, only its items are included and their weights are
    divided by their ``length``. Passing a materialized ``item, baskets`` table as ``item_counts``
    skips the scan that detects hot items.

    The result has each column of ``items`` twice, suffixed ``_a`` and ``_b``, the number of
    ``shared`` baskets and, for weighted entries, the dot product over those baskets as ``dot``.
    """
    spark = entries.sparkSession
    max_size = settings.max_list_length(spark)
    large_baskets, largest_size, estimated_pairs = _basket_sizes(entries, max_size)
    counts = None if item_counts is None else [item_counts, large_baskets]
    by_item, by_basket = Spread.each(entries, "item", "basket", counts=counts)
    filtered_entries, attribute_columns = entries, []
    if items is not None:
        items, attribute_columns = materialize(items), items.drop("item").columns
        filtered_entries = by_item.join(entries, items.select("item"), "left_semi")

    if largest_size <= max_size:
        with_threshold = filtered_entries.withColumn("need", lit(min_shared))
        pairs = _count_regular_pairs(
            with_threshold,
            norms,
            by_item,
            estimate_num_partitions(entries),
            estimated_pairs,
        )
    else:
        with_size = by_basket.join(
            filtered_entries, large_baskets.filter(col("size") > max_size), "left"
        )
        pairs = _count_pairs_with_large_baskets(
            with_size, norms, min_shared, by_item, estimated_pairs
        )

    pairs = pairs.filter(col("shared") >= min_shared)
    if not attribute_columns:
        return pairs
    for side in "ab":
        renames = {name: f"{name}_{side}" for name in attribute_columns}
        pairs = _join_item_lookup(
            pairs, side, items.withColumnsRenamed(renames), by_item
        )
    return pairs


def _basket_sizes(entries: DataFrame, max_size: int) -> tuple[DataFrame, int, float]:
    """Compute basket sizes in one pass and materialize the ``size`` of large or hot baskets.

    Also returns the largest basket size and the estimated number of pairs to count.
    """
    size, observation = col("size"), Observation()
    estimated_pairs = F.sum(size * least(size, lit(max_size)) / 2)
    large_baskets = materialize(
        entries.groupBy("basket")
        .agg(count("*").alias("size"))
        .observe(
            observation, F.max(size).alias("largest"), estimated_pairs.alias("work")
        )
        .filter(size > min(max_size, settings.hot_key_rows(entries.sparkSession)))
    )
    return large_baskets, observation.get["largest"] or 0, observation.get["work"] or 0


def _count_regular_pairs(
    entries: DataFrame,
    norms: DataFrame | None,
    by_item: Spread,
    num_partitions: int,
    estimated_pairs: float,
) -> DataFrame:
    """Count pairs in regular baskets, keeping those that meet the first item's ``need`` threshold.

    Pairs of two hot items are always kept. Normalization is applied after counting, because the few
    distinct values of a rating scale compress far better than normalized weights.
    """
    if dict(entries.dtypes)["item"] == "bigint":
        threshold = when(by_item.is_hot(), 0).otherwise(greatest("need", lit(1)))
        entries = entries.withColumn("need", threshold)
        if "weight" in entries.columns:
            entries = entries.withColumn("weight", zeroifnull("weight"))
        baskets = _deduplicate_baskets(
            entries.filter("item IS NOT NULL"), by_item, num_partitions
        )
        salted = baskets.withColumn("salt", xxhash64("basket")).drop("basket")
        pairs = _merge_partial_counts(
            count_item_pairs(salted, estimated_pairs), lit(1), by_item, store=True
        )
    else:
        partner_lists = _build_partner_lists(entries, by_item, num_partitions)
        pair_counts = _count_partners(
            partner_lists,
            by_item,
            settings.estimate_task_count(entries.sparkSession, estimated_pairs),
        )
        pairs = _merge_partial_counts(pair_counts, col("need"), by_item)
    if norms is None:
        return pairs
    for side in "ab":
        pairs = _join_item_lookup(
            pairs, side, norms.toDF("item", f"length_{side}"), by_item
        )
    return pairs.withColumn("dot", expr("dot / (length_a * length_b)")).drop(
        "length_a", "length_b"
    )


def _deduplicate_baskets(
    entries: DataFrame, by_item: Spread, num_partitions: int
) -> DataFrame:
    """Return distinct multi-item baskets with a ``copies`` count and an array per entry field."""
    fields = _entry_fields(entries)
    entry = struct(by_item.is_hot().alias("is_hot"), *fields)
    array_columns = [f"{field}s" for field in fields]
    return (
        # collect_list gains nothing from partial aggregation, so shuffle the raw rows instead.
        entries.repartition(num_partitions, "basket")
        .groupBy("basket")
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .filter(F.size("entries") > 1)
        .groupBy(
            *(
                col(f"entries.{field}").alias(name)
                for field, name in zip(fields, array_columns)
            )
        )
        .agg(F.min("basket").alias("basket"), count("*").alias("copies"))
    )


def _build_partner_lists(
    entries: DataFrame, by_item: Spread, num_partitions: int
) -> DataFrame:
    """Return each entry of the deduplicated regular baskets with the entries that sort after it."""
    fields = _entry_fields(entries)
    position, size = col("place"), F.size("items")
    return (
        _deduplicate_baskets(entries, by_item, num_partitions)
        .select("*", posexplode("items").alias("place", "item"))
        .filter(position < size - 1)
        .select(
            "basket",
            "copies",
            *(get(f"{field}s", position).alias(field) for field in fields),
            *(
                F.slice(f"{field}s", position + 2, size).alias(f"{field}s")
                for field in fields
            ),
        )
    )


def _build_chunked_partner_lists(entries: DataFrame) -> DataFrame:
    """Split large baskets into chunks and join each entry to every chunk of its basket."""
    fields = _entry_fields(entries)
    chunk_count = ceil(col("size") / settings.max_list_length(entries.sparkSession))
    chunks = entries.groupBy(
        "basket", pmod(xxhash64("item"), chunk_count).alias("chunk")
    ).agg(*(collect_list(field).alias(f"{field}s") for field in fields))
    return (
        entries.withColumn("chunk", explode(sequence(lit(0), chunk_count - 1)))
        .join(chunks, ["basket", "chunk"])
        .drop("chunk", "size")
        .withColumn("copies", lit(1))
    )


def _count_partners(
    partner_lists: DataFrame, by_item: Spread, num_partitions: int
) -> DataFrame:
    """Repartition the partner lists by item, salting hot items, and count each item's partners."""
    partner_is_hot = by_item.is_hot("partner")
    item_is_hot = by_item.is_hot()
    sorts_after_item = when(
        partner_is_hot == item_is_hot, col("partner") > col("item")
    ).otherwise(partner_is_hot)
    measures = [F.sum("copies").alias("shared")]
    if "weight" in partner_lists.columns:
        product = col("weight") * get("weights", "place")
        measures.append(F.sum(product * col("copies")).alias("dot"))
    if "need" in partner_lists.columns:
        measures.append(F.min("need").alias("need"))
    return (
        partner_lists.withColumn(SALT_COLUMN, by_item.slice_by("basket"))
        .repartition(num_partitions, *by_item.join_columns)
        .select("*", posexplode("items").alias("place", "partner"))
        .filter(sorts_after_item)
        .groupBy(*by_item.join_columns, "partner")
        .agg(*measures)
    )


def _merge_partial_counts(
    pair_counts: DataFrame, threshold: Column, by_item: Spread, store: bool = False
) -> DataFrame:
    """Keep the complete counts that meet ``threshold`` and sum the partial counts of hot items.

    If ``store`` is set, the counts are materialized first, split into partial and complete.
    """
    if store:
        _, partial, complete = materialize_split(pair_counts, by_item.is_hot())
    else:
        partial = pair_counts.filter(by_item.is_hot())
        complete = pair_counts.filter(~by_item.is_hot())
    columns = [
        col("item").alias("item_a"),
        col("partner").alias("item_b"),
        *_measure_columns(pair_counts),
    ]
    complete = complete.filter(col("shared") >= threshold).select(columns)
    return (
        complete.union(_sum_pair_measures(partial.select(columns)))
        if by_item.hot_hashes
        else complete
    )


def _count_pairs_with_large_baskets(
    with_size: DataFrame,
    norms: DataFrame | None,
    min_shared: int,
    by_item: Spread,
    estimated_pairs: float,
) -> DataFrame:
    """Count pairs without the deferred baskets, then add their contribution to the candidate pairs.

    ``with_size`` holds the entries and their basket ``size``, which is null for regular baskets.
    """

    def normalize_weights(entries: DataFrame) -> DataFrame:
        if norms is None:
            return entries
        normalized = by_item.join(entries, norms).withColumn(
            "weight", expr("weight / length")
        )
        return normalized.select(entries.columns)

    with_size, large_entries, regular_entries = materialize_split(
        with_size, isnotnull("size")
    )
    large_entries = normalize_weights(large_entries)
    regular_entries = regular_entries.drop("size")
    entry_partitions = estimate_num_partitions(with_size)
    pair_partitions = settings.estimate_task_count(
        with_size.sparkSession, estimated_pairs
    )
    large_basket_counts = materialize(
        large_entries.groupBy("item").agg(count("*").alias("huge_baskets"))
    )
    frequent_items = large_basket_counts.filter(
        col("huge_baskets") >= min_shared
    ).select("item")
    deferred_entries = materialize(
        by_item.join(large_entries, frequent_items, "left_anti").select(
            regular_entries.columns
        )
    )
    frequent_large_entries = materialize(
        by_item.join(large_entries, frequent_items, "left_semi")
    )

    frequent_regular_entries = normalize_weights(
        by_item.join(regular_entries, frequent_items, "left_semi")
    )
    frequent_lists = _build_partner_lists(
        frequent_regular_entries, by_item, entry_partitions
    )
    partner_lists = union_all(
        [frequent_lists, _build_chunked_partner_lists(frequent_large_entries)]
    )
    frequent_item_pairs = _merge_partial_counts(
        _count_partners(partner_lists, by_item, pair_partitions),
        lit(min_shared),
        by_item,
    )

    threshold = (min_shared - zeroifnull("huge_baskets")).alias("need")
    with_threshold = by_item.join(regular_entries, large_basket_counts, "left").select(
        *regular_entries.columns, threshold
    )
    candidates = _count_regular_pairs(
        with_threshold, norms, by_item, entry_partitions, estimated_pairs
    )
    flagged = candidates
    for side in "ab":
        flags = frequent_items.withColumn(f"crowded_{side}", lit(True))
        flagged = _join_item_lookup(flagged, side, flags, by_item, "left")
    flagged = flagged.filter("crowded_a IS NULL OR crowded_b IS NULL")
    candidates = materialize(flagged.select(candidates.columns))

    def get_deferred_counts(
        side: str, other_side: str, other_entries: DataFrame
    ) -> DataFrame:
        renames = {"item": f"item_{other_side}", "weight": "other_weight"}
        matches = _join_item_lookup(candidates, side, deferred_entries, by_item).join(
            other_entries.withColumnsRenamed(renames), ["basket", f"item_{other_side}"]
        )
        if "weight" in matches.columns:
            matches = matches.withColumn("dot", col("weight") * col("other_weight"))
        return matches.withColumn("shared", lit(1)).select(candidates.columns)

    # A basket deferred for both items matches only in ``large_entries``, so it is counted once.
    partial_counts = [
        candidates,
        get_deferred_counts("a", "b", large_entries),
        get_deferred_counts("b", "a", frequent_large_entries),
    ]
    return frequent_item_pairs.union(_sum_pair_measures(union_all(partial_counts)))


def _join_item_lookup(
    pairs: DataFrame, side: str, lookup: DataFrame, by_item: Spread, how: str = "inner"
) -> DataFrame:
    """Join ``pairs`` to ``lookup`` on the item from the given side of each pair."""
    return by_item.join(
        pairs.withColumn("item", col(f"item_{side}")), lookup, how
    ).drop("item")


def _sum_pair_measures(pairs: DataFrame) -> DataFrame:
    sums = [F.sum(measure).alias(measure) for measure in _measure_columns(pairs)]
    return pairs.groupBy("item_a", "item_b").agg(*sums)


def _entry_fields(entries: DataFrame) -> list[str]:
    return [field for field in ("item", "weight", "need") if field in entries.columns]


def _measure_columns(pairs: DataFrame) -> list[str]:
    return [measure for measure in ("shared", "dot") if measure in pairs.columns]
