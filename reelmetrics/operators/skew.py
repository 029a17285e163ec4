"""Joins and aggregations that stay balanced under key skew.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. Most
joins here look up an aggregate, such as a movie's mean, and do not qualify. Instead, hot keys are
salted across several buckets, and only those keys' lookup rows are replicated to every bucket.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, field
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from reelmetrics import settings
from reelmetrics.operators.relational import union_all
from reelmetrics.sources.files import source_row_count
from reelmetrics.sources.scratch import checkpoint_partitions, materialized_row_count

SALT_COLUMN = "_slice"

# A key outside the N most frequent keys holds at most 1/N of the rows.
_MAX_HOT_KEYS = 4096
# The sample is sized to contain this many rows of a key at the hot-key threshold.
_SAMPLE_ROWS_PER_HOT_KEY = 100
_SALT_BUCKETS_PER_PARTITION = 4
_SALT_TYPES = ("int", "bigint", "string", "date", "timestamp")

_salting_plan_cache: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()


@dataclass(frozen=True)
class Spread:
    """A salting plan: the hot values of a join key and the number of salt buckets for each.

    ``hot_hashes`` maps a bucket count to the hashes of the hot keys that use it. A plan only
    affects partitioning: any plan gives the same result.
    """

    key_types: dict[str, str]
    hot_hashes: dict[int, list[int]] = field(default_factory=dict)

    @classmethod
    def of(cls, df: DataFrame, *keys: str, counts: DataFrame | None = None) -> "Spread":
        """Estimate the hot keys of ``df`` from a sample, caching the plan per DataFrame and key.

        This triggers a job, so pass a stored table. The plan also applies to DataFrames derived
        from it. Sampling is skipped only if the table is known to be too small to have a hot key.
        If per-key counts already exist, pass them as ``counts`` (``*keys, count``) to use instead.
        """
        return cls._of_all(df, [keys], None if counts is None else [counts])[0]

    @classmethod
    def each(
        cls, df: DataFrame, *keys: str, counts: list[DataFrame] | None = None
    ) -> list["Spread"]:
        """Like :meth:`of` for several one-column keys, from one sample or each key's ``counts``."""
        return cls._of_all(df, [(key,) for key in keys], counts)

    @classmethod
    def _of_all(
        cls,
        df: DataFrame,
        key_sets: list[tuple[str, ...]],
        counts: list[DataFrame] | None = None,
    ) -> list["Spread"]:
        hot_key_threshold = settings.hot_key_rows(df.sparkSession)
        cached_plans = _salting_plan_cache.setdefault(df, {}).setdefault(
            hot_key_threshold, {}
        )
        if uncached := [keys for keys in key_sets if keys not in cached_plans]:
            counts = counts and [counts[key_sets.index(keys)] for keys in uncached]
            for keys, hot_hashes in zip(
                uncached, _find_hot_key_hashes(df, uncached, hot_key_threshold, counts)
            ):
                cached_plans[keys] = cls(
                    {key: dict(df.dtypes)[key] for key in keys}, hot_hashes
                )
        return [cached_plans[keys] for keys in key_sets]

    def renamed(self, *keys: str) -> "Spread":
        """Return the same plan with its key columns renamed to ``keys``."""
        return Spread(dict(zip(keys, self.key_types.values())), self.hot_hashes)

    @property
    def join_columns(self) -> list[str]:
        """The join keys, including the salt column if there are hot keys."""
        return (
            [*self.key_types, SALT_COLUMN] if self.hot_hashes else list(self.key_types)
        )

    def is_hot(self, *columns: str) -> Column:
        """Return a predicate that matches hot keys; ``columns`` overrides the key column names."""
        if not self.hot_hashes:
            return lit(False)
        all_hashes = [
            key_hash for hashes in self.hot_hashes.values() for key_hash in hashes
        ]
        return self._key_hash(*columns).isin(all_hashes)

    def slice_by(self, *salt: Column | str) -> Column:
        """Return the salt bucket: derived from a hash of ``salt`` for hot keys, 0 otherwise."""
        bucket = pmod(xxhash64(*salt), self._slices_of_hot_key())
        return when(self.is_hot(), bucket).otherwise(0).cast("int")

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign each row on the large side of the join to one salt bucket.

        A retried task must choose the same buckets, or rows would be lost or duplicated. The salt
        is therefore deterministic and excludes doubles and arrays, which may depend on upstream
        row order. It includes the partition id so that even exact duplicates can be separated.
        """
        if not self.hot_hashes:
            return df
        stable_columns = [name for name, dtype in df.dtypes if dtype in _SALT_TYPES]
        return df.withColumn(
            SALT_COLUMN, self.slice_by(spark_partition_id(), *stable_columns)
        )

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate the lookup rows of hot keys to each of their salt buckets."""
        if not self.hot_hashes:
            return lookup
        last_bucket = when(self.is_hot(), self._slices_of_hot_key() - 1).otherwise(0)
        return lookup.withColumn(SALT_COLUMN, explode(sequence(lit(0), last_bucket)))

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        tasks: int | None = None,
    ) -> DataFrame:
        """Join ``df``, which may be skewed, with ``lookup``, which has few rows per key.

        If ``tasks`` is set, use a shuffle hash join with that many partitions to avoid sorting.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"A {how} join would return the copies of unmatched lookup rows."
            )
        df = self.scatter(df)
        lookup = self.replicate(lookup)
        if tasks:
            df = df.repartition(tasks, *self.join_columns)
            lookup = lookup.repartition(tasks, *self.join_columns).hint("shuffle_hash")
        return df.join(lookup, self.join_columns, how).drop(SALT_COLUMN)

    def per_key(
        self,
        df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        tasks: int | None = None,
    ) -> DataFrame:
        """Apply ``transform``, whose groupings and windows must all include the key.

        Rows of non-hot keys are shuffled once, before ``transform`` can fan them out, and all its
        steps reuse that partitioning (``tasks`` partitions, if set). Rows of a hot key are never
        moved into a single partition: each step pre-aggregates them and shuffles on its own
        finer-grained keys. ``df`` is computed once either way.
        """
        partitioning = [tasks, *self.key_types] if tasks else self.key_types
        if not self.hot_hashes:
            return transform(df.repartition(*partitioning))
        df = checkpoint_partitions(df)
        non_hot_result = transform(df.filter(~self.is_hot()).repartition(*partitioning))
        return non_hot_result.union(transform(df.filter(self.is_hot())))

    def _key_hash(self, *columns: str) -> Column:
        column_types = zip(columns or self.key_types, self.key_types.values())
        return xxhash64(*(col(name).try_cast(dtype) for name, dtype in column_types))

    def _slices_of_hot_key(self) -> Column:
        key_hash = self._key_hash()
        cases = [
            when(key_hash.isin(hashes), count)
            for count, hashes in self.hot_hashes.items()
        ]
        return coalesce(*cases, lit(1))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    *keys: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join a table that may be skewed on ``keys`` with a lookup that has few rows per key.

    ``counts`` is passed to :meth:`Spread.of`.
    """
    return Spread.of(df, *keys, counts=counts).join(df, lookup, how)


def row_count(df: DataFrame) -> int:
    """Return the known row count of ``df`` or its source files, falling back to ``count()``."""
    return materialized_row_count(df) or source_row_count(df) or df.count()


def estimate_num_partitions(df: DataFrame, fanout: float = 1) -> int:
    """Estimate the partitions needed to hash ``fanout`` rows per input row in bounded memory.

    Spark sizes partitions by compressed bytes, which gives a task tens of millions of narrow rows.
    """
    return settings.estimate_task_count(df.sparkSession, row_count(df) * fanout)


def _find_hot_key_hashes(
    df: DataFrame,
    key_sets: list[tuple[str, ...]],
    hot_key_threshold: int,
    counts: list[DataFrame] | None,
) -> list[dict]:
    """Return the hot-key hashes for each set of key columns, grouped by salt bucket count."""
    hot_hashes = [{} for _ in key_sets]
    known_row_count = materialized_row_count(df) or source_row_count(df)
    if known_row_count is not None and known_row_count <= hot_key_threshold:
        return hot_hashes
    if counts:
        count_threshold = hot_key_threshold
        key_counts = union_all(
            counts_df.toDF(*keys, "seen").select(
                lit(key_set_index).alias("key_set"),
                xxhash64(*keys).alias("key_hash"),
                "seen",
            )
            for key_set_index, (keys, counts_df) in enumerate(zip(key_sets, counts))
        )
    else:
        count_threshold = min(hot_key_threshold, _SAMPLE_ROWS_PER_HOT_KEY)
        hashes = array(*(xxhash64(*keys) for keys in key_sets))
        key_counts = (
            df.select(*sorted(set().union(*key_sets)))
            .sample(count_threshold / hot_key_threshold, seed=0)
            .select(posexplode(hashes).alias("key_set", "key_hash"))
            .groupBy("key_set", "key_hash")
            .agg(F.count("*").alias("seen"))
        )
    hot_keys = (
        key_counts.filter(col("seen") > count_threshold)
        .orderBy(desc("seen"))
        .take(_MAX_HOT_KEYS * len(key_sets))
    )
    max_buckets = (
        settings.shuffle_partitions(df.sparkSession) * _SALT_BUCKETS_PER_PARTITION
    )
    for key_set_index, key_hash, observed_count in hot_keys:
        # Round up to a power of two so each row is checked against only a few sets of hashes.
        num_buckets = 2 ** math.ceil(math.log2(observed_count / count_threshold))
        hot_hashes[key_set_index].setdefault(min(num_buckets, max_buckets), []).append(
            key_hash
        )
    return hot_hashes
