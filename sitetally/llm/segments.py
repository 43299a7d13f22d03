"""Segmented shingle sets, and an upper bound on the overlap of two sets computed from their signatures alone.

A set's signature (the `outline` column) has three longs per fragment: the size of its segment and a
128-bit parity bitmap in which each shingle flips one bit. Common shingles flip the same bits in both
sets, so the symmetric difference of two segments is at least the Hamming distance of their bitmaps
(Sandes et al. 2020), and at least their difference in size.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr

from sitetally.llm.arrays import lengths_to_offsets

_PARITY_WORDS = 2
_SIGNATURE_WORDS = 1 + _PARITY_WORDS


def compute_fragment_boundaries(sets: DataFrame, num_fragments: int) -> np.ndarray:
    """Return the rank boundaries that split the `shared` shingles of all sets into fragments of about equal size."""
    samples = sets.select(
        explode(
            expr("transform(sequence(0, size(shared) - 1, 64), at -> shared[at])")
        ).alias("at")
    )
    boundaries = samples.approxQuantile(
        "at", [i / num_fragments for i in range(1, num_fragments + 1)], 0.01
    )[:-1]
    return np.array(
        [min(int(boundary), np.iinfo(np.int64).max) for boundary in boundaries],
        np.int64,
    )


def segment_sets(sets: DataFrame, boundaries: np.ndarray) -> DataFrame:
    """Split each `node`'s ascending `shared` ranks into `segments`, one per fragment, and compute its `outline`."""
    schema = "node long, segments array<array<long>>, outline array<long>"
    return sets.select("node", "shared").mapInArrow(
        lambda batches: _segment_batches(batches, boundaries), schema
    )


def overlap_upper_bound(left_col: str, right_col: str, num_fragments: int) -> Column:
    """Return an upper bound on the overlap of two sets, given the names of their signature columns."""

    def fragment_bound_sql(offset: int) -> str:
        sizes = (f"{left_col}[{offset}]", f"{right_col}[{offset}]")
        word_indices = range(offset + 1, offset + _SIGNATURE_WORDS)
        hamming_distance = " + ".join(
            f"bit_count({left_col}[{i}] ^ {right_col}[{i}])" for i in word_indices
        )
        return f"least({', '.join(sizes)}, shiftright({' + '.join(sizes)} - ({hamming_distance}), 1))"

    return expr(
        " + ".join(
            fragment_bound_sql(_SIGNATURE_WORDS * fragment)
            for fragment in range(num_fragments)
        )
    )


def _segment_batches(
    batches: Iterable[pa.RecordBatch], boundaries: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ranks = batch["shared"].flatten().to_numpy()
        row_offsets = np.arange(len(batch) + 1) * (len(boundaries) + 1)
        segment_ids = np.repeat(
            row_offsets[:-1], batch["shared"].value_lengths()
        ) + np.searchsorted(boundaries, ranks)
        signatures = np.zeros((row_offsets[-1], _SIGNATURE_WORDS), np.int64)
        signatures[:, 0] = np.bincount(segment_ids, minlength=row_offsets[-1])
        np.bitwise_xor.at(
            signatures.ravel(),
            segment_ids * _SIGNATURE_WORDS + 1 + ranks // 64 % _PARITY_WORDS,
            1 << ranks % 64,
        )
        segments = pa.ListArray.from_arrays(
            row_offsets,
            pa.ListArray.from_arrays(lengths_to_offsets(signatures[:, 0]), ranks),
        )
        row_signatures = pa.ListArray.from_arrays(
            row_offsets * _SIGNATURE_WORDS, signatures.ravel()
        )
        yield pa.record_batch(
            {"node": batch["node"], "segments": segments, "outline": row_signatures}
        )
