"""Hilbert curve sharding, so that a filter on any of several metadata columns can skip most files.

Each dimension is quantised into equal-frequency buckets. Rows are sorted by the Hilbert index of
their bucket coordinates and split into contiguous ranges. Consecutive points on the curve are always
adjacent, so each range covers a compact bounding box of values.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    count_if,
    expr,
    get,
    isnull,
    lit,
    size,
    struct,
)

from sitetally.llm.frames import store, unwrap_rows, wrap_rows
from sitetally.operators.ordering import number_rows, with_prefix_sums
from sitetally.sinks.scratch import scratch_scope


def assign_hilbert_shards(
    docs: DataFrame, dimensions: Sequence[str], num_shards: int, *, bits: int = 8
) -> DataFrame:
    """Add `curve_index`, `shard` (0 to num_shards - 1) and `slot` (consecutive from 0 in each shard) to `docs`.

    `dimensions` names columns of any sortable type, each split into 2 ** bits buckets. Shard row counts
    differ by at most one, even if all rows fall in one bucket, because ties are broken by `doc_id`;
    rows that also tie on `doc_id` get adjacent positions in arbitrary order. Nulls go in the same
    bucket as the lowest values. If there are fewer rows than shards, some shards are empty. Text is
    passed through without being inspected.
    """
    if num_shards < 1 or not 0 < bits * len(dimensions) < 64 or bits > 12:
        raise ValueError(
            "needs a shard, a dimension, and at most 12 bits per dimension and 63 in all"
        )
    with scratch_scope(docs.sparkSession):
        buckets = [_quantile_bucket(docs, name, bits) for name in dimensions]

    def compute_curve_index(points: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(points.flatten().to_numpy().reshape(len(points), -1), bits)
        )

    indexed = wrap_rows(
        docs,
        "doc_id",
        arrow_udf(compute_curve_index, "long")(array(*buckets)).alias("curve_index"),
    )
    numbered = number_rows(indexed, "position", ["curve_index", "doc_id"], start=0)
    row_count = max(docs.count(), 1)
    numbered = numbered.withColumn(
        "shard", expr(f"position * {num_shards} div {row_count}")
    )
    slot = expr(f"position - (shard * {row_count} + {num_shards - 1}) div {num_shards}")
    return unwrap_rows(
        numbered,
        {
            "curve_index": col("curve_index"),
            "shard": col("shard").cast("int"),
            "slot": slot,
        },
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by `shard`, with files in curve order so that statistics also prune."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def shard_ranges(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return the pruning manifest: each shard's `rows` and a struct of `least`, `greatest`, `nulls` per dimension."""
    stats = (
        struct(
            F.min(name).alias("least"),
            F.max(name).alias("greatest"),
            count_if(isnull(name)).alias("nulls"),
        )
        for name in dimensions
    )
    stat_columns = (stat.alias(name) for stat, name in zip(stats, dimensions))
    return sharded.groupBy("shard").agg(count("*").alias("rows"), *stat_columns)


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of `points`, using the algorithm of Skilling (2004)."""
    axes = points.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            level_bit = (axis >> level) & 1
            swap_mask = (axes[0] ^ axis) & low_mask & (level_bit - 1)
            axes[0] ^= swap_mask | (low_mask * level_bit)
            axis ^= swap_mask
    index = np.zeros(len(points), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits form a Gray code; decode it with a running XOR.
            index = (index << 1) | ((index ^ (axis >> level)) & 1)
    return index


def _quantile_bucket(docs: DataFrame, col_name: str, bits: int) -> Column:
    """Return each value's quantile bucket, based on its midrank among the non-null rows."""
    counts = store(
        docs.select(col(col_name).alias("value"))
        .filter("value IS NOT NULL")
        .groupBy("value")
        .count()
    )
    row_count = counts.agg(F.sum("count")).first()[0]
    if not row_count:
        return lit(0)
    bucket = expr(f"(2 * below + count) * {1 << bits} div {2 * row_count}").alias(
        "cell"
    )
    cumulative_counts = with_prefix_sums(counts, {"below": "count"}, ["value"], [])
    buckets, lower_bounds = zip(
        *sorted(cumulative_counts.groupBy(bucket).agg(F.min("value")).collect())
    )
    bucket_index = size(
        F.filter(lit(list(lower_bounds)), lambda bound: bound <= col(col_name))
    )
    return get(lit([buckets[0], *buckets]), bucket_index)
