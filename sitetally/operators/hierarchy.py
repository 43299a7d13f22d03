"""Operators for parent-child hierarchies of any depth, which may contain orphans or cycles.

A `nodes` DataFrame has a unique `node` column and a `parent` column. A root is its own parent.

Traversal uses pointer jumping: each iteration self-joins the partial ancestor paths a few times,
multiplying the path length covered. The number of iterations is logarithmic in the depth, and
the full transitive closure is never built.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    nullif,
    posexplode,
    struct,
    substr,
    when,
)

from sitetally.functions.numbers import sum_columns
from sitetally.operators.joins import Salt, lookup, union_by_name
from sitetally.operators.sizes import fits_broadcast_threshold
from sitetally.sinks.scratch import materialize

# Path length multiplier per iteration: two iterations cover a tree of depth 22.
_GROWTH_FACTOR = 5

# Combines a path segment's value with the value of the segment directly above it.
CombineFn = Callable[[Column, Column], Column]


def resolve_ancestors(
    nodes: DataFrame, name: str | None = None, separator: str = " / "
) -> DataFrame:
    """Resolve each node's topmost ancestor. Return one row per node, with

    - `top`: the topmost ancestor, or null if the path leads into a cycle;
    - `rooted`: whether that ancestor is a root, rather than a node with a null or unknown parent;
    - `depth`: the number of edges up to `top`;
    - if `name` is given, `path`: the names from below the root down to the node, joined by
      `separator`; null if any of them is null.
    """
    is_root = col("node").eqNullSafe(col("parent"))
    initial_columns = {
        "next": nullif("parent", "node"),
        "top": col("node"),
        "rooted": is_root,
        "length": lit(1),
    }
    combiners = {
        "top": _take_upper,
        "rooted": _take_upper,
        "length": lambda lower, upper: lower + upper,
    }
    is_complete = isnull("next")
    result_columns = {
        "top": when(is_complete, col("top")),
        "depth": when(is_complete, col("length") - 1),
    }
    if name:
        component = when(is_root, "").otherwise(concat(lit(separator), name))
        initial_columns["path"], combiners["path"] = (
            struct(col("node").alias("lowest"), component.alias("text")),
            _concat_paths,
        )
        result_columns["path"] = when(
            col("rooted"), substr("path.text", lit(len(separator) + 1))
        )

    paths = nodes.withColumns(initial_columns).select("node", *initial_columns)
    max_length = 1
    while True:
        paths = materialize(_extend_paths(paths, combiners))
        max_length = max_length * _GROWTH_FACTOR
        # All paths shorter than max_length are complete, and a longer acyclic path would have a suffix of every length.
        if paths.filter(is_complete & (col("length") == max_length - 1)).isEmpty():
            return paths.withColumns(result_columns).drop("next", "length")


def find_cycles(nodes: DataFrame) -> DataFrame:
    """For nodes whose paths lead into a cycle, return `cycle` (the cycle's smallest node id) and `in_cycle`."""
    paths = materialize(nodes.selectExpr("node", "parent AS next", "node AS lowest"))
    path_length = 1
    node_count = paths.count()
    while path_length < node_count:
        paths = materialize(_extend_paths(paths, {"lowest": least}))
        path_length = path_length * _GROWTH_FACTOR
    # After node_count hops, every path ends inside a cycle, every cycle member is the endpoint
    # of some path, and each member's own path covers the entire cycle.
    with_cycle = lookup(
        paths,
        paths.selectExpr("node AS next", "lowest AS cycle"),
        "next",
        salt=Salt("node"),
    )
    members = paths.selectExpr("next AS node", "true AS member").distinct()
    return lookup(with_cycle, members, "node").selectExpr(
        "node", "cycle", "member IS NOT NULL AS in_cycle"
    )


def subtree_sums(nodes: DataFrame, measures: list[str], height: int) -> DataFrame:
    """Sum `measures` over each node and all of its descendants.

    `nodes` must have no cycles or self-referencing roots: each path ends at a null or unknown parent and
    has at most `height` nodes. Before each iteration, a node's sums cover `levels` levels of its subtree,
    so propagating them to the ancestors at each multiple of `levels` counts every descendant once.
    """
    totals = nodes.selectExpr("node", "parent AS next", *measures)
    levels = 1
    while levels < height:
        paths = _extend_paths(
            totals.withColumn("receivers", array("node")), {"receivers": concat}
        )
        contributions = paths.select(
            posexplode("receivers").alias("hops", "node"), "next", *measures
        )
        aggregated = contributions.groupBy("node").agg(
            min_by("next", "hops").alias("next"), *sum_columns(*measures)
        )
        totals = materialize(aggregated)
        levels = levels * _GROWTH_FACTOR
    return totals.drop("next")


def _extend_paths(paths: DataFrame, combiners: Mapping[str, CombineFn]) -> DataFrame:
    """Extend each path by self-joining on `next`, its next ancestor, which is null once the path is complete."""
    upper_paths = paths.select(
        col("node").alias("next"), struct("next", *combiners).alias("upper")
    )
    is_matched = isnotnull("upper")
    updated_columns = {"next": col("upper.next")} | {
        column: when(
            is_matched, combine(col(column), col(f"upper.{column}"))
        ).otherwise(col(column))
        for column, combine in combiners.items()
    }
    active = paths
    completed = []
    needs_shuffle = not fits_broadcast_threshold(paths)
    for hop in range(_GROWTH_FACTOR - 1):
        # Exclude completed paths from shuffle joins. Active paths converge on a few ancestors, so salt the join key.
        if needs_shuffle or not hop:
            active = materialize(active) if hop else active
            completed.append(active.filter("next IS NULL"))
            active = active.filter("next IS NOT NULL")
        active = (
            lookup(active, upper_paths, "next", salt=Salt("node"))
            .withColumns(updated_columns)
            .drop("upper")
        )
    return union_by_name(active, *completed)


def _concat_paths(lower: Column, upper: Column) -> Column:
    """Concatenate two path segments. The text is null if they share their smallest node id, which indicates a cycle."""
    text = when(
        lower["lowest"] != upper["lowest"], concat(upper["text"], lower["text"])
    )
    return struct(
        least(lower["lowest"], upper["lowest"]).alias("lowest"), text.alias("text")
    )


def _take_upper(lower: Column, upper: Column) -> Column:
    return upper
