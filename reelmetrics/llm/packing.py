"""Vectorized packing of runs of 64-bit integers into a binary column.

Runs use frame-of-reference encoding (offsets from the minimum), or delta encoding if ascending.
The residuals are stored by byte plane. All-zero planes are omitted, and mostly zero planes are
left to shuffle compression.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from reelmetrics.llm.workers import lengths_to_offsets

# ``shift`` counts trailing zero bits common to all residuals; ``planes`` is a mask of stored planes.
_HEADER_DTYPE = np.dtype(
    [("size", "<u4"), ("least", "<u8"), ("shift", "u1"), ("planes", "u1")]
)


def pack_runs(
    values: np.ndarray, run_starts: np.ndarray, ascending: bool = False
) -> pa.Array:
    """Split ``values`` into non-empty runs at ``run_starts`` and encode each as a binary value."""
    headers = np.zeros(len(run_starts), _HEADER_DTYPE)
    headers["size"] = sizes = np.diff(run_starts, append=len(values))
    headers["least"] = np.minimum.reduceat(values, run_starts)
    if ascending:
        residuals = np.diff(values, prepend=np.uint64(0))
        residuals[run_starts] = 0
    else:
        residuals = values - np.repeat(headers["least"], sizes)
    used_bits = np.bitwise_or.reduceat(residuals, run_starts)
    headers["shift"] = shifts = np.bitwise_count(~used_bits & (used_bits - 1)) % 64
    headers["planes"] = np.packbits(_as_byte_matrix(used_bits >> shifts))
    residuals >>= np.repeat(shifts, sizes)

    offsets = lengths_to_offsets(
        _HEADER_DTYPE.itemsize + sizes * np.bitwise_count(headers["planes"])
    )
    data = np.empty(offsets[-1], np.uint8)
    data[_header_positions(offsets)] = headers.view(np.uint8)
    for plane, selector, positions in _iter_plane_positions(offsets, headers):
        data[positions] = _as_byte_matrix(residuals)[:, plane][selector]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(run_starts), buffers).cast(
        pa.binary()
    )


def unpack_runs(packed: pa.ChunkedArray, ascending: bool = False) -> np.ndarray:
    """Decode all runs into one flat array. The runs may have been packed by different tasks."""
    data, offsets, headers = _parse_packed_runs(packed)
    sizes = headers["size"].astype(np.int64)
    values = np.zeros(sizes.sum(), np.uint64)
    for plane, selector, positions in _iter_plane_positions(offsets, headers):
        _as_byte_matrix(values)[:, plane][selector] = data[positions]
    values <<= np.repeat(headers["shift"], sizes)
    bases = headers["least"]
    if ascending:
        # The cumulative sum spans all runs. Overflow is safe because the subtraction wraps too.
        np.cumsum(values, out=values)
        bases = bases - values[lengths_to_offsets(sizes)[:-1]]
    values += np.repeat(bases, sizes)
    return values


def run_sizes(packed: pa.ChunkedArray) -> np.ndarray:
    """Return the number of values in each run."""
    return _parse_packed_runs(packed)[2]["size"].astype(np.int64)


def _parse_packed_runs(
    packed: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the data buffer, run offsets and run headers of a packed column."""
    runs = packed.cast(pa.large_binary()).combine_chunks()
    _, offsets, data = runs.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        runs.offset : runs.offset + len(runs) + 1
    ]
    data = np.frombuffer(data or b"", np.uint8)
    return data, offsets, data[_header_positions(offsets)].view(_HEADER_DTYPE)


def _as_byte_matrix(values: np.ndarray) -> np.ndarray:
    return values.view(np.uint8).reshape(-1, 8)


def _header_positions(offsets: np.ndarray) -> np.ndarray:
    return (offsets[:-1, None] + np.arange(_HEADER_DTYPE.itemsize)).ravel()


def _iter_plane_positions(offsets: np.ndarray, headers: np.ndarray) -> Iterator[tuple]:
    """Yield each stored plane's index, a selector for the values in it, and their byte positions."""
    sizes = headers["size"].astype(np.int64)
    has_plane = np.unpackbits(headers["planes"]).reshape(-1, 8).astype(bool)
    strides = np.repeat(headers["size"], sizes)
    positions = np.repeat(
        offsets[:-1] + _HEADER_DTYPE.itemsize - lengths_to_offsets(sizes)[:-1], sizes
    )
    positions += np.arange(len(positions))
    for plane in np.flatnonzero(has_plane.any(axis=0)):
        run_mask = has_plane[:, plane]
        selector = slice(None) if run_mask.all() else np.repeat(run_mask, sizes)
        yield plane, selector, positions[selector]
        positions[selector] += strides[selector]
