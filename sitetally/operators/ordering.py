"""Row numbers and running totals within groups of any size.

A window function processes an entire group in one task. These operators instead range-partition
the rows into evenly sized slices, so that a skewed group spans many slices, and then propagate one
offset per group and slice across the slice boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from sitetally.operators.joins import lookup, prepare_lookup_table
from sitetally.operators.sizes import fits_broadcast_threshold, get_shuffle_partitions
from sitetally.sinks.scratch import materialize

SLICE_COLUMN = "_slice"

SortOrder = Sequence[Column | str]


def assign_range_slices(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition the rows evenly by `order` and add the partition id as SLICE_COLUMN.

    Range boundaries are sampled. They are stable under executor loss but vary between evaluations,
    so materialize the result before reusing it. Rows with equal sort keys share a slice.
    """
    return rows.repartitionByRange(*_explicit_partition_count(rows), *order).withColumn(
        SLICE_COLUMN, spark_partition_id()
    )


def partition_by_group_slice(
    rows: DataFrame, within: Sequence[str], order: SortOrder
) -> DataFrame:
    """Apply `assign_range_slices`, then repartition for windows partitioned by `within` and SLICE_COLUMN."""
    return assign_range_slices(rows, [*within, *order]).repartition(
        *_explicit_partition_count(rows), *within, SLICE_COLUMN
    )


def number_rows(
    rows: DataFrame,
    output_column: str,
    order: SortOrder,
    within: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers as `output_column`, ordered by `order` and beginning at `start` in each `within` group."""
    sort_keys = [*within, *order]
    slice_keys = ["_group", SLICE_COLUMN]
    # The generated ids are consecutive within a slice, so one offset per group and slice converts them to row numbers.
    id_columns = {
        "_group": struct(*within) if within else lit(0),
        "_seat": monotonically_increasing_id(),
    }
    indexed = materialize(
        assign_range_slices(rows, sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(id_columns)
    )
    slice_stats = indexed.groupBy(*slice_keys).agg(
        count("*").alias("size"), F.min("_seat").alias("first_seat")
    )
    offset = (
        start + _sum_preceding("size", ["_group"], [SLICE_COLUMN]) - col("first_seat")
    )
    with_offsets = lookup(
        indexed,
        prepare_lookup_table(slice_stats.select(*slice_keys, offset.alias("_shift"))),
        slice_keys,
    )
    return with_offsets.select(
        *rows.columns, expr("_seat + _shift").alias(output_column)
    )


def with_prefix_sums(
    rows: DataFrame, totals: Mapping[str, str], order: SortOrder, within: Sequence[str]
) -> DataFrame:
    """For each `name: column` pair, add `name` as the exclusive prefix sum of `column` within each group."""
    slice_keys = [*within, SLICE_COLUMN]
    local_sums = {
        name: _sum_preceding(column, slice_keys, order)
        for name, column in totals.items()
    }
    with_local_sums = materialize(
        partition_by_group_slice(rows, within, order).withColumns(local_sums)
    )
    slice_totals = with_local_sums.groupBy(*slice_keys).agg(
        *(F.sum(column).alias(name) for name, column in totals.items())
    )
    offsets = slice_totals.select(
        *slice_keys,
        *(
            _sum_preceding(name, within, [SLICE_COLUMN]).alias(f"_carried_{name}")
            for name in totals
        ),
    )
    global_sums = [expr(f"{name} + _carried_{name} AS {name}") for name in totals]
    return lookup(
        with_local_sums, prepare_lookup_table(offsets), slice_keys, nulls_match=True
    ).select(*rows.columns, *global_sums)


def top_n_per_group(
    rows: DataFrame, rank_column: str, n: int, order: SortOrder, within: Sequence[str]
) -> DataFrame:
    """Return the top `n` rows per group, numbered in `rank_column`. Each task emits only its local top rows."""
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    return rows.withColumn(rank_column, row_number).filter(col(rank_column) <= n)


def _explicit_partition_count(rows: DataFrame) -> list[int]:
    """Return the shuffle partition count as a one-element list, or an empty list for small inputs.

    Without an explicit count, Spark coalesces partitions by compressed size. Hot-key rows
    compress so well that most of them would end up in a single task again.
    """
    return [] if fits_broadcast_threshold(rows) else [get_shuffle_partitions(rows)]


def _sum_preceding(column: str, within: Sequence[str], order: SortOrder) -> Column:
    window = (
        Window.partitionBy(*within)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(F.sum(column).over(window))
