"""Executor-side Arrow/NumPy conversions. `offsets` splits a flat array into runs: run i is [offsets[i], offsets[i+1])."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, treating nulls as empty."""
    values = pc.fill_null(values.cast(pa.large_binary()), b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def encode_runs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode the raw bytes of each run as one Arrow binary value."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data]
    )


def decode_runs(
    values: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary values into a flat array and offsets; the inverse of `encode_runs`."""
    data, offsets = flatten_bytes(values)
    return (
        np.require(data.view(dtype), requirements="A"),
        offsets // np.dtype(dtype).itemsize,
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run, returning 0 for empty runs."""
    is_nonempty = offsets[1:] > offsets[:-1]
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty])
    sums = np.zeros(len(is_nonempty), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def eight_byte_windows(data: np.ndarray, count: int) -> np.ndarray:
    """Return the first `count` sliding 8-byte windows as uint64 values, zero-padded past the end of `data`."""
    padded = np.zeros(count + 8, np.uint8)
    padded[: len(data)] = data[: len(padded)]
    return np.ndarray(count, "<u8", padded, strides=1)


def scramble(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on uint64 values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: list[str], target_rows: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted input to about `target_rows` rows without splitting key groups. Yields (batch, group offsets)."""

    def concat_with_offsets(
        parts: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        combined = pa.concat_batches(parts)
        is_boundary = np.zeros(len(combined) + 1, bool)
        for key in keys:
            is_boundary[find_run_offsets(combined[key].to_numpy())] = True
        return combined, np.flatnonzero(is_boundary)

    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered[1:])) >= target_rows:
            combined, offsets = concat_with_offsets(buffered)
            buffered = [combined[offsets[-2] :]]
            if len(offsets) > 2:
                yield combined[: offsets[-2]], offsets[:-1]
    if buffered:
        yield concat_with_offsets(buffered)


def chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Yield slices of about `chunk_bytes` bytes, without splitting a text, to limit task memory usage."""
    _, offsets = flatten_bytes(texts)
    return (
        slice(start, end)
        for start, end in pairwise(
            find_run_offsets(offsets[:-1] // chunk_bytes).tolist()
        )
    )


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying `chunk_slices` to its `text` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["text"], chunk_bytes)
    )
