"""Helpers for running Python on executors in bounded chunks and passing arrays between tasks."""

import ctypes
import inspect
import platform
from collections.abc import Callable, Iterator, Sequence
from functools import wraps
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmetrics.shipping import distribute_package

Rows = TypeVar("Rows", pa.RecordBatch, pa.Array)

MAX_CHUNK_BYTES = 4 * 2**20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_GLIBC = ctypes.CDLL(None) if platform.libc_ver()[0] == "glibc" else None


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the package to Python workers and cap the Arrow batch size unless already set."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, MAX_CHUNK_BYTES)
    distribute_package(spark)


def frugal(function: Callable) -> Callable:
    """Decorate a function to release unused memory to the OS after each call.

    Workers are reused across tasks, and allocators retain freed memory. Over a chain of operators,
    a worker would otherwise retain the peak allocation of each, on top of the executor's full heap.
    """

    @wraps(function)
    def wrapper(*args):
        result = function(*args)
        _release_memory()
        return result

    # Spark inspects the function signature to decide which arguments to pass.
    wrapper.__signature__ = inspect.signature(function)
    return wrapper


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    if _GLIBC:
        _GLIBC.malloc_trim(0)


def iter_chunks(rows: Rows, max_bytes: int = 2 * MAX_CHUNK_BYTES) -> Iterator[Rows]:
    """Recursively halve a batch or array until each chunk is one row or fits in ``max_bytes``."""
    if len(rows) > 1 and rows.nbytes > max_bytes:
        yield from iter_chunks(rows[: len(rows) // 2], max_bytes)
        yield from iter_chunks(rows[len(rows) // 2 :], max_bytes)
    elif len(rows):
        yield rows


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: StructType | str
) -> DataFrame:
    """Map ``func`` over chunks of ``df``. It must return one array or list per ``schema`` column."""
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    @frugal
    def process_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(list(func(chunk)), schema=arrow_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(process_chunk, iter_chunks(batch))

    return df.mapInArrow(process_partition, schema)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. On hashes, this is many times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets, treating nulls as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_rows(batch: pa.RecordBatch) -> bytes:
    """Serialize a batch as zstd-compressed Arrow IPC, which nearly halves its shuffle size."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack_rows(packed: bytes) -> pa.RecordBatch:
    """Deserialize a batch written by :func:`pack_rows`."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(packed, options=options).read_next_batch()
