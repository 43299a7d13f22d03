"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014).

Edges point from a `node` to a smaller `root`. Large-star uses a salted join to redirect each edge to
its root's minimum root. Small-star sorts the edges, and each task links its nodes to the minimum
node of their local component (Park et al. 2016). This is correct for any partitioning of the edges,
so a high-degree node can span many tasks. Neither step increases the edge count.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from sitetally.llm.arrays import rebatch_by_key
from sitetally.llm.frames import store
from sitetally.operators.joins import Salt, lookup

_EDGES_AT_ONCE = 500_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the minimum node of its connected component.

    `input_edges` has two integer columns and should be cheap to scan. Edge direction, duplicate
    edges, self-loops and edges with a null endpoint are ignored.
    """
    endpoint_exprs = "bigint(greatest(a, b)) AS node", "bigint(least(a, b)) AS root"
    edges = store(
        _small_star(
            input_edges.toDF("a", "b").filter("a != b").selectExpr(*endpoint_exprs),
            "node",
            "root",
        )
    )
    # Each node now has at most one edge per task. Partition by node to colocate them, or the loop may never converge.
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges), "node"))
    return edges.distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    min_roots = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("above")
    )
    return lookup(edges, min_roots, "root", salt=Salt("node")).selectExpr(
        "node", "coalesce(above, root) AS root"
    )


def _small_star(edges: DataFrame, *partition_cols: str) -> DataFrame:
    sorted_edges = edges.repartitionByRange(*partition_cols).sortWithinPartitions(
        "node", "root"
    )
    return sorted_edges.mapInArrow(_contract_edges, "node long, root long")


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, _ in rebatch_by_key(batches, ["node"], _EDGES_AT_ONCE):
        endpoints = np.array([column.to_numpy() for column in batch.columns])
        nodes, (src, dst) = np.unique(endpoints, return_inverse=True)
        roots = nodes[_find_component_roots(src, dst, len(nodes))]
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )


def _find_component_roots(one: np.ndarray, other: np.ndarray, count: int) -> np.ndarray:
    parent = np.arange(count)
    while (parent[one] != parent[other]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[one], parent[other]),
            np.minimum(parent[one], parent[other]),
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node maps to exactly one root, treating each root as mapping to itself."""
    node_roots = edges.select(explode(array("node", "root")).alias("node"), "root")
    return (
        node_roots.groupBy("node")
        .agg((F.min("root") != F.max("root")).alias("torn"))
        .filter("torn")
        .count()
        == 0
    )
