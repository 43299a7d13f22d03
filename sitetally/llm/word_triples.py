"""Sorting and serialization for triples of 64-bit word ids, stored as arrays of shape (3, n).

Frequent words are assigned ids below MIN_RARE_ID; all other words use their hash as the id.
Packing is lossless: frequent-word ids take 20 bits, and all other ids are stored in full.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from sitetally.llm.arrays import find_run_offsets, offsets_to_run_ids
from sitetally.llm.cells import compress_array, stable_argsort, decompress_array

_CODE_BITS = 20
MIN_RARE_ID = (1 << _CODE_BITS) - 1


def pack(triples: np.ndarray, *, steps: bool = True) -> bytes:
    """Serialize and compress triples. `steps` enables delta encoding, which is compact for sorted triples."""
    first, second, third = np.minimum(triples, MIN_RARE_ID).view(np.int64)
    keys = (first << _CODE_BITS | second) << _CODE_BITS | third
    codes = compress_array(np.diff(keys, prepend=0) if steps else keys)
    return (
        len(codes).to_bytes(4)
        + codes
        + zstandard.compress(triples[triples >= MIN_RARE_ID].tobytes(), 1)
    )


def unpack(packed: bytes, *, steps: bool = True) -> np.ndarray:
    end = 4 + int.from_bytes(packed[:4])
    keys = decompress_array(packed[4:end], np.uint64)
    keys = np.cumsum(keys) if steps else keys
    triples = np.stack(
        [keys >> 2 * _CODE_BITS, keys >> _CODE_BITS & MIN_RARE_ID, keys & MIN_RARE_ID]
    )
    triples[triples == MIN_RARE_ID] = np.frombuffer(
        zstandard.decompress(packed[end:]), np.uint64
    )
    return triples


def unpack_all(cells: pa.Array | pa.ChunkedArray, *, steps: bool = True) -> np.ndarray:
    return np.hstack([unpack(cell, steps=steps) for cell in cells.to_pylist()])


def argsort_triples(triples: np.ndarray) -> np.ndarray:
    """Return the indices that sort triples lexicographically. Ids are replaced by ranks so that two fit in one int64."""
    is_rare = triples >= MIN_RARE_ID
    ranks = triples.astype(np.int64)
    hashes, inverse = np.unique(triples[is_rare], return_inverse=True)
    ranks[is_rare], radix = MIN_RARE_ID + inverse, MIN_RARE_ID + len(hashes)
    pairs = ranks[0] * radix + ranks[1]
    order = np.argsort(pairs)
    return order[
        np.argsort(
            offsets_to_run_ids(find_run_offsets(pairs[order])) * radix
            + ranks[2][order],
            kind="stable",
        )
    ]


def find_column_run_offsets(ids: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting runs of consecutive identical columns."""
    is_boundary = np.ones(ids.shape[1] + 1, bool)
    is_boundary[1:-1] = (ids[:, 1:] != ids[:, :-1]).any(axis=0)
    return np.flatnonzero(is_boundary)


def pack_cells(
    shard_ids: np.ndarray, triples: np.ndarray, values: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a batch with one row per non-empty shard: its sorted triples packed as `keys` and its compressed `values`."""
    order = stable_argsort(shard_ids)
    groups = (
        order[start:end]
        for start, end in pairwise(find_run_offsets(shard_ids[order]).tolist())
    )
    cells = [
        {
            "shard": shard_ids[idx[0]],
            "keys": pack(triples.take(idx, 1)),
            "values": compress_array(values[idx]),
        }
        for idx in groups
    ]
    if cells:
        yield pa.RecordBatch.from_pylist(cells)


def unpack_cells(
    cells: pa.RecordBatch | pa.Table, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the triples and values produced by `pack_cells`."""
    return unpack_all(cells["keys"]), np.concatenate(
        [decompress_array(cell, dtype) for cell in cells["values"].to_pylist()]
    )
