"""Count item pairs in regular baskets, shuffling the partner lists as compressed blocks.

A shuffle block (the ``parcel`` column) holds partner lists sent from one map task to one reduce
task. The lists within a basket are suffixes of one another, so only the longest is sent, with its
sorted ids delta-encoded. The reduce task expands them into pairs, one bucket of items at a time.
"""

import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelmetrics import settings
from reelmetrics.functions.arrays import pack, portions, run_starts, unpack
from reelmetrics.shipping import distribute_package

_ENTRIES_AT_ONCE = 2**21
_PAIRS_AT_ONCE = 2**20
_PAIRS_PER_BUCKET = 2**23
# A task keeps all its partner lists in memory: at most one entry per pair, usually five bytes each.
_PAIRS_PER_TASK = 100_000_000
_MIXER = np.uint64(0x9E3779B97F4A7C15)


class _PartnerLists(NamedTuple):
    """A decoded shuffle block. Each entry in ``leaders`` pairs with the next ``lengths`` entries."""

    least_id: np.int64
    offsets: np.ndarray
    leaders: np.ndarray
    lengths: np.ndarray
    copies: np.ndarray
    needs: np.ndarray
    weight_codes: np.ndarray | None = None
    weight_values: np.ndarray | None = None

    def items(self, indices: np.ndarray) -> np.ndarray:
        return self.offsets[indices].astype(np.int64) + self.least_id

    def weights(self, indices: np.ndarray) -> np.ndarray:
        return self.weight_values[self.weight_codes[indices]]


def count_item_pairs(baskets: DataFrame, estimated_pairs: float) -> DataFrame:
    """Count co-occurrences of each item with the partners that follow it in a basket.

    Each row of ``baskets`` has a ``copies`` count, an integer ``salt`` and the equal-length arrays
    ``items`` (integers), ``needs`` (minimum shared-basket thresholds) and optionally ``weights``.
    Returns ``item, partner, shared``, plus ``dot`` if weighted, for pairs that meet the item's
    threshold. Items with a threshold of 0 are partitioned by salt and produce partial counts.
    """
    spark = baskets.sparkSession
    has_weights = "weights" in baskets.columns
    distribute_package(spark)
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        settings.estimate_task_count(spark, estimated_pairs),
    )
    tasks = parallelism * max(
        1, math.ceil(estimated_pairs / _PAIRS_PER_TASK / parallelism)
    )
    num_buckets = max(1, math.ceil(estimated_pairs / _PAIRS_PER_BUCKET / tasks))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches):
            yield from _build_shuffle_blocks(batch, tasks)

    def count_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = [
            _unpack_shuffle_block(payload.as_py())
            for batch in batches
            for payload in batch["parcel"]
        ]
        bucket_ids = [_assign_buckets(block, tasks, num_buckets) for block in blocks]
        for bucket in range(num_buckets if blocks else 0):
            yield _count_bucket_pairs(
                blocks, [np.flatnonzero(ids == bucket) for ids in bucket_ids]
            )

    schema = "item bigint, partner bigint, shared bigint" + (
        ", dot double" if has_weights else ""
    )
    return (
        baskets.mapInArrow(encode_partition, "task int, parcel binary")
        .repartitionById(tasks, "task")
        .mapInArrow(count_partition_pairs, schema)
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate basket batches to produce fewer, larger shuffle blocks."""
    buffer, entry_count = [], 0
    for batch in batches:
        buffer.append(batch)
        entry_count += len(batch["items"].flatten())
        if entry_count >= _ENTRIES_AT_ONCE:
            yield pa.concat_batches(buffer)
            buffer, entry_count = [], 0
    if entry_count:
        yield pa.concat_batches(buffer)


def _build_shuffle_blocks(
    baskets: pa.RecordBatch, tasks: int
) -> Iterator[pa.RecordBatch]:
    items, thresholds, *weights = (
        baskets[name].flatten().to_numpy(zero_copy_only=False)
        for name in ("items", "needs", "weights")
        if name in baskets.column_names
    )
    items, weights = items.astype(np.int64), [
        values.astype(np.float64) for values in weights
    ]
    sizes = baskets["items"].value_lengths().to_numpy()
    copies, salts = (
        np.repeat(baskets[name].to_numpy(), sizes) for name in ("copies", "salt")
    )
    partner_counts = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(items)) - 1

    task_ids = _hash_pair(items, np.where(thresholds == 0, salts, 0), 32) % tasks
    leaders = np.flatnonzero(partner_counts)
    leaders = leaders[np.argsort(_downcast_counts(task_ids[leaders]), kind="stable")]
    for start, end in itertools.pairwise(
        [*run_starts(task_ids[leaders]), len(leaders)]
    ):
        for chunk in portions(partner_counts[leaders[start:end]], _PAIRS_AT_ONCE):
            block_leaders = leaders[start:end][chunk]
            # Each leader's segment runs to the next leader or to the end of its basket.
            segment_lengths = np.minimum(
                partner_counts[block_leaders] + 1,
                np.diff(block_leaders, append=len(items)),
            )
            entry_indices = _expand_ranges(block_leaders, segment_lengths)
            deltas = np.diff(items[entry_indices], prepend=0)
            # Zigzag-encode so that small negative deltas also become small unsigned integers.
            deltas = ((deltas << 1) ^ (deltas >> 63)).view(np.uint64)
            arrays = [
                deltas,
                segment_lengths,
                partner_counts[block_leaders] + 1 == segment_lengths,
                copies[block_leaders],
                thresholds[block_leaders],
            ]
            for values in weights:
                encoded = pa.array(values[entry_indices]).dictionary_encode()
                arrays += [
                    _downcast_counts(encoded.indices.to_numpy()),
                    encoded.dictionary.to_numpy(),
                ]
            task_id = task_ids[block_leaders[:1]].astype(np.int32)
            yield pa.record_batch({"task": task_id, "parcel": [pack(*arrays)]})


def _unpack_shuffle_block(parcel: bytes) -> _PartnerLists:
    deltas, segment_lengths, ends_basket, copies, thresholds, *weights = unpack(parcel)
    items = np.cumsum(((deltas >> 1) ^ -(deltas & 1)).view(np.int64))
    ends = np.cumsum(segment_lengths)
    leaders = ends - segment_lengths
    min_id = items.min()
    lengths = ends[ends_basket][np.cumsum(ends_basket) - ends_basket] - leaders - 1
    columns = (items - min_id).view(np.uint64), leaders, lengths, copies, thresholds
    return _PartnerLists(min_id, *map(_downcast_counts, columns), *weights)


def _assign_buckets(block: _PartnerLists, tasks: int, num_buckets: int) -> np.ndarray:
    """Assign leaders to buckets by item hash, or round-robin where partial counts are allowed."""
    items = block.items(block.leaders)
    item_hashes = _hash_pair(items, np.zeros_like(items), 32) // tasks
    return _downcast_counts(
        np.where(block.needs == 0, np.arange(len(items)), item_hashes) % num_buckets
    )


def _count_bucket_pairs(
    blocks: list[_PartnerLists], leader_indices: list[np.ndarray]
) -> pa.RecordBatch:
    """Prune pairs using per-hash counts as an upper bound, then count the rest exactly."""
    pair_count = sum(
        int(block.lengths[indices].sum())
        for block, indices in zip(blocks, leader_indices)
    )
    bits = max(1, min(pair_count, _PAIRS_PER_BUCKET - 1).bit_length())
    upper_bounds = np.zeros(2**bits, np.int64)
    hashes_by_block = []
    for block, indices in zip(blocks, leader_indices):
        leaders, lengths, copies = _take_as_int64(
            indices, block.leaders, block.lengths, block.copies
        )
        partners = block.items(_expand_ranges(leaders + 1, lengths))
        hashes = _hash_pair(np.repeat(block.items(leaders), lengths), partners, bits)
        np.add.at(upper_bounds, hashes, np.repeat(copies, lengths))
        hashes_by_block.append(hashes.astype(np.int32))

    partial_counts, pending_rows = [], 0
    for block, indices, hashes in zip(blocks, leader_indices, hashes_by_block):
        columns = block.leaders, block.lengths, block.copies, block.needs
        leaders, lengths, copies, thresholds = _take_as_int64(indices, *columns)
        candidates = np.flatnonzero(
            upper_bounds[hashes] >= np.repeat(thresholds, lengths)
        )
        ends = lengths.cumsum()
        list_indices = np.searchsorted(ends, candidates, side="right")
        left = leaders[list_indices]
        right = (leaders + 1 + lengths - ends)[list_indices] + candidates
        partial_counts.append(
            [
                block.items(left),
                block.items(right),
                thresholds[list_indices],
                copies[list_indices],
            ]
        )
        if block.weight_codes is not None:
            partial_counts[-1].append(
                block.weights(left) * block.weights(right) * copies[list_indices]
            )
        pending_rows += len(candidates)
        if pending_rows > max(_PAIRS_AT_ONCE, len(partial_counts[0][0])):
            partial_counts = [_merge_pair_counts(partial_counts)]
            pending_rows = 0
    item, partner, thresholds, shared, *dots = _merge_pair_counts(partial_counts)
    columns = [
        column[shared >= thresholds] for column in (item, partner, shared, *dots)
    ]
    return pa.record_batch(dict(zip(["item", "partner", "shared", "dot"], columns)))


def _expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``lengths``."""
    positions = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    positions += np.arange(len(positions))
    return positions


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _take_as_int64(indices: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    return [column[indices].astype(np.int64) for column in columns]


def _merge_pair_counts(partial_counts: list[list[np.ndarray]]) -> list[np.ndarray]:
    item, partner, thresholds, *measures = map(np.concatenate, zip(*partial_counts))
    order = np.lexsort((partner, item))
    starts = run_starts(item[order], partner[order])
    sums = [np.add.reduceat(measure[order], starts) for measure in measures]
    return [column[order[starts]] for column in (item, partner, thresholds)] + sums


def _hash_pair(left: np.ndarray, right: np.ndarray, bits: int) -> np.ndarray:
    mixed = (left.view(np.uint64) * _MIXER ^ right.view(np.uint64)) * _MIXER
    return (mixed >> (64 - bits)).view(np.int64)
