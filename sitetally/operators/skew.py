"""Detect hot keys that have too many rows for a single task.

Key frequencies are estimated with a count-min sketch (Cormode and Muthukrishnan 2005) of depth two:
each key hashes to one bucket per sketch row, and is hot if both its buckets are. The input is not
sampled, so the total is exact, no key is underestimated, and the result is independent of row order
and partitioning. Memory use in tasks and on the driver is bounded by the sketch size.
"""

import math
from collections.abc import Mapping, Sequence
from functools import cached_property

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    expr,
    least,
    lit,
    posexplode,
    shiftright,
    when,
    xxhash64,
)

from sitetally.operators.sizes import get_shuffle_partitions

_LINES, _CELL_BITS = 2, 14
_SKETCH_WIDTH = 1 << _CELL_BITS

# Limit per sketch row. Milder skew is left to adaptive query execution.
_MAX_HOT_BUCKETS = 64

# Size of each split of a hot key, as a fraction of a task's rows. Small enough for hashing to balance the load.
_TASK_SIZE_FRACTION = 0.125


class HotKeys:
    """A frequency sketch of several `key_sets` in `rows`, computed in a single scan when a join first needs it.

    The sketch affects only partitioning, never join results, so it is best built on the source
    table and reused for all downstream joins on these keys. Null is treated as a regular key value.
    """

    def __init__(self, rows: DataFrame, *key_sets: Sequence[str]) -> None:
        self._rows = rows
        self._key_sets = [list(keys) for keys in key_sets]

    def ways(self, keys: Sequence[str]) -> Column:
        """Return the salt factor for the value of `keys`, which is 1 unless the key is hot.

        A sketch of a single key set also works for differently named columns with the same values.
        """
        key_set_index = (
            self._key_sets.index(list(keys)) if len(self._key_sets) > 1 else 0
        )
        sketch_rows = [
            self._hot_cells.get(key_set_index * _LINES + row_index)
            for row_index in range(_LINES)
        ]
        if not all(sketch_rows):
            return lit(1)
        return least(
            *(
                _lookup_salt_factor(bucket, salt_factors)
                for bucket, salt_factors in zip(_hash_buckets(keys), sketch_rows)
            )
        )

    @cached_property
    def _hot_cells(self) -> dict[int, dict[int, int]]:
        buckets = array(
            *(bucket for keys in self._key_sets for bucket in _hash_buckets(keys))
        )
        sketch = (
            self._rows.select(posexplode(buckets).alias("line", "cell"))
            .groupBy("line", "cell")
            .count()
        )
        counts = sketch.toArrow().to_pandas().set_index("cell")
        num_partitions = get_shuffle_partitions(self._rows)
        return {
            row_index: _compute_salt_factors(group["count"], num_partitions)
            for row_index, group in counts.groupby("line")
        }


def _hash_buckets(keys: Sequence[str]) -> list[Column]:
    return [
        shiftright(xxhash64(*keys), row_index * _CELL_BITS).bitwiseAND(
            _SKETCH_WIDTH - 1
        )
        for row_index in range(_LINES)
    ]


def _compute_salt_factors(counts: pd.Series, num_partitions: int) -> dict[int, int]:
    """Return salt factors for one sketch row's hot buckets. The threshold allows for collisions with cold keys."""
    total = counts.sum()
    split_size = max(total / num_partitions * _TASK_SIZE_FRACTION, 1)
    hot_buckets = (
        counts[counts > split_size + 2 * total / _SKETCH_WIDTH]
        .sort_index()
        .nlargest(_MAX_HOT_BUCKETS)
    )
    return {
        bucket: math.ceil(count / split_size) for bucket, count in hot_buckets.items()
    }


def _lookup_salt_factor(bucket: Column, salt_factors: Mapping[int, int]) -> Column:
    factor_map = expr(
        f"map({', '.join(f'{bucket_id}L, {factor}' for bucket_id, factor in salt_factors.items())})"
    )
    return when(bucket.isin(list(salt_factors)), factor_map[bucket]).otherwise(1)
