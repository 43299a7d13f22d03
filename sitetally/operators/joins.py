"""Skew-tolerant joins.

A table is broadcast if it fits `spark.sql.autoBroadcastJoinThreshold`; one that may be larger than
its inputs is materialized first to check its actual size. Larger tables are shuffled, with hot keys
salted if the caller provides a `Salt`. Adaptive query execution handles any remaining skew.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from sitetally.operators.sizes import (
    fits_broadcast_threshold,
    fits_in_task_memory,
    would_auto_broadcast,
    has_row_expanding_operator,
)
from sitetally.operators.skew import HotKeys
from sitetally.sinks.scratch import materialize


@dataclass(frozen=True)
class Salt:
    """Salting options that distribute hot-key rows across tasks by the hash of the column `by`.

    Hot keys are detected in `keys_in`, which defaults to the rows being joined. If those come from a
    shuffle, pass an upstream DataFrame with the same keys so that detection needs only a scan. Pass
    the same `HotKeys` to several joins to run detection only once.
    """

    by: str
    keys_in: DataFrame | HotKeys | None = None


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    salt: Salt | None = None,
    nulls_match: bool = False,
    keyed: bool = False,
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to a `table` with few rows per key.

    `how` is left, inner, left_semi or left_anti. A `keyed` table has about one row per key and so
    partitions evenly. If its partitions fit in memory, a shuffle hash join is used to avoid sorting.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if (
        can_broadcast := fits_broadcast_threshold(table)
    ) and has_row_expanding_operator(table):
        table = materialize(table)
        can_broadcast = fits_broadcast_threshold(table)
    if can_broadcast:
        table, extra_keys = broadcast(table), []
    else:
        use_hash_join = keyed and fits_in_task_memory(table)
        extra_keys = ["_route"]
        rows, table = _with_salted_key(rows, table, keys, salt)
        if use_hash_join or would_auto_broadcast(table):
            table = table.hint("shuffle_hash" if use_hash_join else "merge")
    if not nulls_match:
        return rows.join(table, extra_keys + keys, how).drop(*extra_keys)
    # Wrap the keys in a struct for a null-safe join: struct equality treats null fields as equal.
    rows, table = (side.withColumn("_key", struct(*keys)) for side in (rows, table))
    return rows.join(table.drop(*keys), [*extra_keys, "_key"], how).drop(
        *extra_keys, "_key"
    )


def prepare_lookup_table(table: DataFrame) -> DataFrame:
    """Materialize, if needed, a table far smaller than its inputs so that `lookup` can broadcast it if it fits."""
    return table if fits_broadcast_threshold(table) else materialize(table)


def resolve_names(
    rows: DataFrame, names: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """For each `id column: name column` pair, add the name by looking up the id in the two-column DataFrame `names`."""
    for id_column, name_column in columns.items():
        rows = lookup(rows, names.toDF(id_column, name_column), id_column)
    return rows


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _with_salted_key(
    rows: DataFrame, table: DataFrame, keys: list[str], salt: Salt | None
) -> tuple[DataFrame, DataFrame]:
    """Add the join key `_route` to both sides: a hash of the keys, salted for hot keys.

    Each hot-key row is assigned to one salt bucket, and the matching table rows are replicated to all buckets.

    The extra key is useful even without salting. Spark splits a skewed partition only if both join
    sides come directly from a shuffle and nothing downstream relies on the partitioning, which does not
    hold for a table that was just grouped by the key. `_route` gives the join its own partitioning.
    """
    key_hash = xxhash64(*keys)
    if salt is None or fits_broadcast_threshold(rows):
        return rows.withColumn("_route", key_hash), table.withColumn("_route", key_hash)

    key_source = rows if salt.keys_in is None else salt.keys_in
    num_buckets = (
        key_source if isinstance(key_source, HotKeys) else HotKeys(key_source, keys)
    ).ways(keys)
    replicated = table.withColumn("_route", explode(sequence(lit(0), num_buckets - 1)))
    return (
        rows.withColumn(
            "_route", key_hash.bitwiseXOR(pmod(xxhash64(salt.by), num_buckets))
        ),
        replicated.withColumn("_route", key_hash.bitwiseXOR(col("_route"))),
    )
