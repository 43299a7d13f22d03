"""Pack billions of small numeric values into few rows to reduce shuffle overhead.

Spark's per-row overhead far exceeds the eight bytes of a hashed n-gram. Each task therefore groups
its values by destination shard and emits one *cell* per shard: a row with one binary value per array.
Spark partitions, sorts, spills and retries cells like any other rows.
"""

import numpy as np
import pyarrow as pa
import zstandard

from sitetally.llm.arrays import encode_runs, find_run_offsets


def group_by_shard(
    shard: np.ndarray, **arrays: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Group `arrays` into cell columns with one row per distinct `shard`, preserving order within each shard."""
    order = stable_argsort(shard)
    offsets = find_run_offsets(shard[order])
    return {"shard": shard[order[offsets[:-1]]]} | {
        name: encode_runs(values[order], offsets) for name, values in arrays.items()
    }


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers, downcasting them so NumPy can use radix sort."""
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )


def compress_array(values: np.ndarray) -> bytes:
    """Byte-shuffle an array and compress it with Zstandard for storage."""
    return zstandard.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1
    )


def decompress_array(compressed: bytes, dtype: np.typing.DTypeLike) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return byte_planes.T.ravel().view(dtype)
