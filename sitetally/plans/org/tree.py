"""Paths, integrity checks and headcount rollups for the organisation hierarchy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from sitetally.operators.hierarchy import find_cycles, subtree_sums, resolve_ancestors
from sitetally.operators.joins import Salt, lookup, union_by_name
from sitetally.sinks.scratch import materialize

# Root units included in attendance reports. Visitors belong to a separate root.
WORKFORCE_ROOTS = ("Staff", "Contractors")


def unit_paths(units: DataFrame, roots: Sequence[str] = WORKFORCE_ROOTS) -> DataFrame:
    """Return every descendant of `roots` with its depth and path, e.g. 'site / company / section'."""
    descendants = _filter_by_roots(
        resolve_ancestors(_to_nodes(units), name="name"), units, roots
    )
    return descendants.selectExpr("node AS unit_id", "root_name", "depth", "path")


def find_orphaned_units(units: DataFrame, badge_holders: DataFrame) -> DataFrame:
    """Return units unreachable from any root. Their badge holders are missing from all attendance reports.

    `cause_unit_id` identifies the unit to fix: the one without a known parent, or the lowest id in a cycle.
    """
    ancestry = resolve_ancestors(_to_nodes(units))
    orphans = ancestry.filter("top IS NOT NULL AND NOT rooted")
    cycles = find_cycles(
        _to_nodes(units).join(ancestry.filter("top IS NULL"), "node", "left_semi")
    )
    invalid_units = union_by_name(
        orphans.selectExpr("node", "'orphan' AS fault", "top AS cause_unit_id"),
        cycles.selectExpr(
            "node",
            "if(in_cycle, 'in_cycle', 'below_cycle') AS fault",
            "cycle AS cause_unit_id",
        ),
    )
    holder_counts = badge_holders.groupBy(col("org_id").alias("node")).agg(
        count("*").alias("holders")
    )
    return (
        invalid_units.join(holder_counts, "node", "left")
        .fillna({"holders": 0})
        .withColumnRenamed("node", "unit_id")
    )


def headcount_rollup(
    units: DataFrame,
    badge_holders: DataFrame,
    employees: DataFrame,
    roots: Sequence[str] = WORKFORCE_ROOTS,
) -> DataFrame:
    """Count the units, badge holders and smartwatch wearers in the subtree of each descendant of `roots`."""
    direct_counts = (
        lookup(badge_holders, employees, "employee_id", salt=Salt("person_id"))
        .groupBy(col("org_id").alias("node"))
        .agg(
            count("*").alias("total_holders"),
            count_if("has_smartwatch").alias("watch_holders"),
        )
    )
    nodes = materialize(
        _filter_by_roots(resolve_ancestors(_to_nodes(units)), units, roots)
        .join(_to_nodes(units), "node")
        .join(direct_counts, "node", "left")
        .selectExpr(
            "node",
            "parent",
            "depth",
            "1L AS subtree_units",
            "total_holders",
            "watch_holders",
        )
        .fillna({"total_holders": 0, "watch_holders": 0})
    )
    max_depth = nodes.agg(F.max("depth")).first()[0] or 0
    return (
        subtree_sums(
            nodes, ["subtree_units", "total_holders", "watch_holders"], max_depth
        )
        .join(
            nodes.selectExpr("node", "depth", "total_holders AS direct_holders"), "node"
        )
        .selectExpr(
            "node AS unit_id",
            "depth",
            "subtree_units",
            "direct_holders",
            "total_holders",
            "watch_holders",
        )
    )


def _to_nodes(units: DataFrame) -> DataFrame:
    return units.selectExpr("unit_id AS node", "parent_id AS parent", "name")


def _filter_by_roots(
    ancestry: DataFrame, units: DataFrame, roots: Sequence[str]
) -> DataFrame:
    """Filter `ancestry` to descendants of `roots` and add `root_name`."""
    root_units = units.filter(col("name").isin(*roots)).filter("unit_id = parent_id")
    root_lookup = root_units.selectExpr("unit_id AS top", "name AS root_name")
    return lookup(
        ancestry.filter("depth > 0"), root_lookup, "top", "inner", salt=Salt("node")
    )
