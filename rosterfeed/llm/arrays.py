"""NumPy and Arrow helpers shared by the executor-side code of several operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio: an odd multiplier that mixes each bit into the higher bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix a 64-bit value into each running hash, element-wise."""
    mixed = (hashes ^ values) * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    return mixed


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of `window_size` values."""
    hashes = np.zeros(max(0, len(values) - window_size + 1), np.uint64)
    for offset in range(window_size):
        hashes = combine_hashes(hashes, values[offset : offset + len(hashes)])
    return hashes


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into a single array."""
    offsets = np.cumsum(lengths, dtype=np.int64) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum(dtype=np.int64))


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that match on all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return their sorted starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def bounded_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split a sequence into slices with a total size of roughly `target_size` each.

    A slice can exceed the target, but only by less than the size of its last item.
    """
    starts, lengths = find_runs(
        (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    )
    return map(slice, starts.tolist(), (starts + lengths).tolist())


def to_binary_array(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array of `values`, split at the element indices `starts`."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )


def from_binary_array(array: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Read concatenated binary values as one NumPy array. Inverse of `to_binary_array`."""
    values = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    if not len(values):
        return np.empty(0, dtype)
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, values.offset + len(values) + 1)
    return np.frombuffer(data_buffer[offsets[values.offset] : offsets[-1]], dtype)


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a table to compressed Arrow IPC, which Spark stores and shuffles as opaque bytes."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def deserialize_table(value: pa.BinaryScalar) -> pa.Table:
    """Deserialize a table written by `serialize_table`."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(value.as_buffer(), options=options).read_all()


def columns(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays."""
    return [table[name].to_numpy(zero_copy_only=False) for name in names]
