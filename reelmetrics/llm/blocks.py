"""Exact corpus-wide counts of high-cardinality keys (one per word), using about six bytes per key.

One row per n-gram would shuffle many times the corpus size. Instead, documents are stored in blocks
of a few megabytes, and packed arrays are exchanged in two shuffles:

1. Each block pre-aggregates its keys and range-partitions them into buckets.
2. Each bucket sums the partial counts, filters the totals, and sends each block those for its keys.

Even a hot key appears only once per block, and no document ids are shuffled with it. The number of
buckets scales with the corpus, so block and bucket sizes stay bounded. When there are so many
buckets that a block's arrays would become too fragmented, relays act as intermediate combiners:
each aggregates a wide key range for many blocks and forwards the result.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmetrics import settings
from reelmetrics.llm import workers
from reelmetrics.llm.documents import materialize_and_clean_shuffles
from reelmetrics.llm.packing import pack_runs, run_sizes, unpack_runs
from reelmetrics.sources.scratch import materialize_with_metrics

# Text has at most one word per two bytes, and typically one per six.
_TEXT_BYTES_PER_BUCKET = 8 * 2**20
# Maximum number of key arrays per sender; at this limit a full block has about 40 keys per array.
_FAN_OUT = 2**14
# By default Parquet first checks the row group size after 100 rows, too late for rows this large.
LARGE_ROWS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": "false",
    "compression": "none",
}
_MESSAGES = "block long, bucket long, keys binary, counts binary"
_MESSAGE_FIELDS = pa.schema(
    {
        "block": pa.int64(),
        "bucket": pa.int64(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)


class Counts(NamedTuple):
    """Sorted distinct keys and their counts."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, keys: Sequence[np.ndarray], counts: Sequence[np.ndarray] | None = None
    ) -> "Counts":
        """Sum ``counts`` by key across arrays, or count occurrences if ``counts`` is omitted."""
        all_keys = np.concatenate([np.empty(0, np.uint64), *keys])
        if counts is None or not len(all_keys):
            all_keys.sort()
            starts = workers.run_starts(all_keys)
            return cls(
                all_keys[starts],
                np.diff(starts, append=len(all_keys)).astype(np.uint64),
            )
        order = np.argsort(all_keys)
        all_keys = all_keys[order]
        starts = workers.run_starts(all_keys)
        all_keys = all_keys[starts]
        return cls(all_keys, np.add.reduceat(np.concatenate(counts)[order], starts))

    def look_up(self, keys: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return the counts for each array of keys, using 0 for missing keys."""
        all_keys = np.concatenate([np.empty(0, np.uint64), *keys])
        indices = (
            pc.index_in(pa.array(all_keys), pa.array(self.keys))
            .fill_null(-1)
            .to_numpy()
        )
        counts = np.append(self.counts, np.uint64(0))[indices]
        return np.split(
            counts,
            workers.lengths_to_offsets([len(key_array) for key_array in keys])[1:],
        )[:-1]


@dataclass(frozen=True)
class TextBlocks:
    """Documents in numbered blocks, materialized so that task retries see the same blocks."""

    table: DataFrame
    text_bytes: int

    @classmethod
    def store(cls, docs: DataFrame) -> "TextBlocks":
        """Write all columns of ``docs`` in blocks, without a shuffle."""
        packed = workers.map_chunks(
            docs,
            lambda chunk: [[workers.pack_rows(chunk)], [chunk["text"].nbytes]],
            "documents binary, text_bytes long",
        ).withColumn("block", monotonically_increasing_id())
        table, metrics = materialize_with_metrics(
            packed, LARGE_ROWS, size=F.sum("text_bytes")
        )
        return cls(table, metrics["size"] or 0)

    def count(
        self,
        count_keys: Callable[..., Counts],
        count_filter: Callable[[np.ndarray], np.ndarray],
        given: DataFrame | None = None,
    ) -> DataFrame:
        """Count keys corpus-wide and materialize, per block, the totals that pass ``count_filter``.

        ``count_keys`` takes the same arguments as the function passed to :meth:`map`. The high bits
        of its keys must be uniformly distributed.
        """
        num_buckets = max(1, math.ceil(self.text_bytes / _TEXT_BYTES_PER_BUCKET))
        num_ranges = min(num_buckets, _FAN_OUT)

        def emit_partial_counts(block_id: int, *inputs) -> list:
            return _build_messages(block_id, count_keys(*inputs), num_ranges)

        messages = self._visit(emit_partial_counts, _MESSAGES, given)
        replies = self._answers(
            messages, num_ranges, math.ceil(num_buckets / num_ranges), count_filter
        )
        return materialize_and_clean_shuffles(
            replies, LARGE_ROWS | {"compression": "zstd"}
        )

    def map(
        self, func: Callable[..., Sequence], schema: str, given: DataFrame | None = None
    ):
        """Apply ``func`` to each block to produce the columns of ``schema``.

        ``func`` receives the block's documents. If ``given`` is a result of :meth:`count`, it also
        receives the block's :class:`Counts` from that result.
        """
        return self._visit(lambda _, *inputs: func(*inputs), schema, given)

    @property
    def _tasks(self) -> int:
        """Explicit partition count. Packed data is costly per byte, so AQE must not coalesce it."""
        num_blocks = math.ceil(self.text_bytes / workers.MAX_CHUNK_BYTES)
        return max(
            1, min(2 * num_blocks, settings.shuffle_partitions(self.table.sparkSession))
        )

    def _grouped(self, df: DataFrame, *keys: str) -> GroupedData:
        return df.repartition(self._tasks, *keys).groupBy(*keys)

    def _answers(
        self,
        messages: DataFrame,
        num_ranges: int,
        num_relays: int,
        count_filter: Callable,
    ) -> DataFrame:
        """Reply to messages with filtered totals, using ``num_relays`` groups per key range."""
        num_subranges = min(num_relays, _FAN_OUT)

        @workers.frugal
        def reduce_bucket(received: pa.Table) -> pa.Table:
            keys, counts = _unpack_counts(received)
            totals = Counts.of([keys], [counts])
            mask = count_filter(totals.counts)
            return _build_replies(
                received, keys, Counts(totals.keys[mask], totals.counts[mask])
            )

        @workers.frugal
        def combine_and_forward(received: pa.Table) -> pa.Table:
            relay_id = received["relay"][0].as_py()
            partial_counts = _merge_counts(received)
            return pa.table(
                _build_messages(relay_id, partial_counts, num_ranges * num_subranges),
                schema=_MESSAGE_FIELDS,
            )

        @workers.frugal
        def route_replies(received: pa.Table, replies: pa.Table) -> pa.Table:
            return _build_replies(
                received, _unpack_counts(received)[0], _merge_counts(replies)
            )

        if num_relays == 1:
            return self._grouped(messages, "bucket").applyInArrow(
                reduce_bucket, _MESSAGES
            )
        relay_messages = messages.withColumn(
            "relay", pmod(xxhash64("block"), num_relays)
        )
        relay_groups = self._grouped(relay_messages, "relay", "bucket")
        forwarded = relay_groups.applyInArrow(combine_and_forward, _MESSAGES)
        replies = self._answers(
            forwarded,
            num_ranges * num_subranges,
            math.ceil(num_relays / num_subranges),
            count_filter,
        )
        relay_replies = replies.selectExpr(
            "block relay", f"bucket div {num_subranges} bucket", "keys", "counts"
        )
        cogrouped = relay_groups.cogroup(
            self._grouped(relay_replies, "relay", "bucket")
        )
        return cogrouped.applyInArrow(route_replies, _MESSAGES)

    def _visit(
        self, func: Callable[..., Sequence], schema: str, given: DataFrame | None
    ):
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        blocks, func = self.table.select("block", "documents"), workers.frugal(func)

        def process_blocks(
            block_rows: pa.Table | pa.RecordBatch, *counts: Counts
        ) -> Iterator[pa.RecordBatch]:
            for block_id, packed in zip(
                block_rows["block"].to_pylist(), block_rows["documents"]
            ):
                columns = func(block_id, workers.unpack_rows(packed.as_py()), *counts)
                yield pa.record_batch(list(columns), schema=arrow_schema)

        def process_without_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from process_blocks(batch)

        def process_with_counts(block_rows: pa.Table, replies: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                process_blocks(block_rows, _merge_counts(replies)), arrow_schema
            )

        if given is None:
            return blocks.mapInArrow(process_without_counts, schema)
        cogrouped = self._grouped(blocks, "block").cogroup(
            self._grouped(given, "block")
        )
        return cogrouped.applyInArrow(process_with_counts, schema)


def _build_messages(sender_id: int, key_counts: Counts, num_ranges: int) -> list:
    """Build message columns with one row for each of the sender's non-empty key ranges."""
    bucket_ids = (key_counts.keys >> 32) * np.uint64(num_ranges) >> 32
    starts = workers.run_starts(bucket_ids)
    routing_keys = np.full(len(starts), sender_id), bucket_ids[starts].astype(np.int64)
    return [*routing_keys, *_pack_counts(key_counts, starts)]


def _build_replies(messages: pa.Table, keys: np.ndarray, totals: Counts) -> pa.Table:
    """Reply to each message with its ``keys`` found in ``totals``, skipping messages with none."""
    (key_totals,) = totals.look_up([keys])
    matched_indices = np.flatnonzero(key_totals)
    message_indices = np.searchsorted(
        np.cumsum(run_sizes(messages["keys"])), matched_indices, "right"
    )
    starts = workers.run_starts(message_indices)
    routing_keys = messages.select(["block", "bucket"]).take(message_indices[starts])
    packed_totals = _pack_counts(
        Counts(keys[matched_indices], key_totals[matched_indices]), starts
    )
    return pa.table([*routing_keys.columns, *packed_totals], schema=_MESSAGE_FIELDS)


def _pack_counts(key_counts: Counts, starts: np.ndarray) -> list[pa.Array]:
    return [
        pack_runs(key_counts.keys, starts, ascending=True),
        pack_runs(key_counts.counts, starts),
    ]


def _unpack_counts(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Unpack all messages into concatenated key and count arrays."""
    return unpack_runs(messages["keys"], ascending=True), unpack_runs(
        messages["counts"]
    )


def _merge_counts(messages: pa.Table) -> Counts:
    keys, counts = _unpack_counts(messages)
    return Counts.of([keys], [counts])
