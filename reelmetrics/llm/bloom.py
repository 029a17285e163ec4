"""Bloom filter cascade for exact membership within a known universe (Larisch et al., S&P 2017).

The first level holds the listed keys, the second holds the first level's false positives in the
universe, the third holds the listed keys that pass the second, and so on until no false positives
remain. A key is listed if it passes an odd number of levels. The cascade's size scales with the
list and barely depends on the universe.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, bit_or
from xxhash import xxh3_64_intdigest

from reelmetrics.llm import workers
from reelmetrics.llm.documents import materialize_and_clean_shuffles
from reelmetrics.sources.scratch import release, materialized_row_count

# Each level costs a pass over the data, so later levels use a lower rate than the size-optimal one.
_LATER_LEVEL_FALSE_POSITIVE_RATE = 1 / 64
# The increment and the first multiplier of SplitMix64.
_STEP = 0x9E3779B97F4A7C15
_MIXER = np.uint64(0xBF58476D1CE4E5B9)


class _BloomLevel(NamedTuple):
    words: np.ndarray
    probes: int
    seed: int

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys whose probed bits are all set."""
        candidate_indices = np.arange(len(keys))
        hashes = _hash_keys(keys, self.seed)
        for probe in range(self.probes):
            word_indices, bit_masks = _probe_position(
                hashes[candidate_indices], probe, len(self.words)
            )
            candidate_indices = candidate_indices[
                self.words[word_indices] & bit_masks != 0
            ]
        return candidate_indices


@dataclass(frozen=True)
class BloomCascade:
    """Exact membership test for keys in the list or universe. Other keys may be false positives."""

    levels: tuple[_BloomLevel, ...]

    @classmethod
    def build(
        cls, listed_keys: DataFrame, universe: DataFrame, most_bytes: int = 256 * 2**20
    ) -> "BloomCascade":
        """Build from two DataFrames with a non-null string ``key`` column. Duplicates are allowed.

        The universe is filtered map-side, so only keys that pass the first level are shuffled.
        Raises ``ValueError`` if the cascade would exceed ``most_bytes``, the broadcast size limit.
        """
        spark = listed_keys.sparkSession
        included = materialize_and_clean_shuffles(listed_keys.select("key").distinct())
        excluded = universe.select("key")
        # This false positive rate gives the second level about as many keys as the list.
        false_positive_rate = min(
            _LATER_LEVEL_FALSE_POSITIVE_RATE,
            materialized_row_count(included) / max(1, excluded.count()),
        )
        levels = []
        while materialized_row_count(included):
            num_probes = math.ceil(-math.log2(false_positive_rate))
            num_words = math.ceil(
                materialized_row_count(included) * num_probes / math.log(2) / 64
            )
            if 8 * num_words + sum(level.words.nbytes for level in levels) > most_bytes:
                raise ValueError(
                    f"The cascade would take more than {most_bytes} bytes."
                )
            levels.append(
                _build_level(included, num_words, num_probes, seed=len(levels))
            )
            passes_level = (
                cls(tuple(levels[-1:])).first_listed(spark, array("key")).isNotNull()
            )
            false_positives = materialize_and_clean_shuffles(
                excluded.filter(passes_level).distinct().subtract(included)
            )
            release(excluded)
            included, excluded, false_positive_rate = (
                false_positives,
                included,
                _LATER_LEVEL_FALSE_POSITIVE_RATE,
            )
        release(included, excluded)
        return cls(tuple(levels))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask indicating which keys are listed."""
        is_listed = np.zeros(len(keys), bool)
        candidate_indices = np.arange(len(keys))
        for level in self.levels:
            candidate_indices = candidate_indices[level.passes(keys[candidate_indices])]
            is_listed[candidate_indices] ^= True
        return is_listed

    def first_listed(self, spark: SparkSession, keys: Column) -> Column:
        """Return the first listed key in an array column, or null if there is none."""
        workers.prepare_workers(spark)
        broadcast_cascade = spark.sparkContext.broadcast(self)

        @arrow_udf("string")
        def first_listed(key_arrays: pa.Array) -> pa.Array:
            flat_keys = key_arrays.flatten()
            encoded_keys = flat_keys.dictionary_encode()
            is_listed = broadcast_cascade.value.contains(
                encoded_keys.dictionary.to_numpy(zero_copy_only=False)
            )
            match_indices = np.append(
                np.flatnonzero(is_listed[encoded_keys.indices.to_numpy()]),
                len(flat_keys),
            )
            offsets = workers.lengths_to_offsets(
                key_arrays.value_lengths().fill_null(0)
            )
            first_indices = match_indices[np.searchsorted(match_indices, offsets[:-1])]
            return flat_keys.take(
                pa.array(first_indices, mask=first_indices >= offsets[1:])
            )

        return first_listed(keys)


def _build_level(
    keys: DataFrame, num_words: int, num_probes: int, seed: int
) -> _BloomLevel:
    """Build a Bloom filter of ``num_words`` 64-bit words using a bitwise OR aggregation."""

    def compute_bit_positions(chunk: pa.RecordBatch) -> list:
        hashes = _hash_keys(chunk["key"].to_pylist(), seed)
        positions = [
            _probe_position(hashes, probe, num_words) for probe in range(num_probes)
        ]
        return [np.concatenate(column).view(np.int64) for column in zip(*positions)]

    bit_positions = workers.map_chunks(
        keys, compute_bit_positions, "word long, bit long"
    )
    aggregated = (
        bit_positions.groupBy("word").agg(bit_or("bit").alias("bits")).toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[aggregated["word"].to_numpy()] = aggregated["bits"].to_numpy()
    return _BloomLevel(words.view(np.uint64), num_probes, seed)


def _hash_keys(keys, seed: int) -> np.ndarray:
    """Hash keys with a per-level seed so collisions on one level do not carry over to the next."""
    return np.fromiter(
        (xxh3_64_intdigest(key.encode(), seed) for key in keys), np.uint64
    )


def _probe_position(
    hashes: np.ndarray, probe: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and bit mask for the given probe."""
    mixed = hashes + np.uint64(probe * _STEP % 2**64)
    mixed = (mixed ^ mixed >> 30) * _MIXER
    return (mixed ^ mixed >> 27) % np.uint64(num_words), np.uint64(1) << (mixed >> 58)
