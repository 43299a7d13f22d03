"""Organisation hierarchy queries that read directly from a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from sitetally.plans.org import tree
from sitetally.sources.raw import Sources


def org_unit_paths(spark: SparkSession, source: str) -> DataFrame:
    """Return the full path of every staff and contractor unit, at any depth."""
    return tree.unit_paths(Sources(spark, source).read("org_units"))


def org_tree_faults(spark: SparkSession, source: str) -> DataFrame:
    """Return units affected by a missing parent or a cycle, with the count of badge holders each omits from reports."""
    sources = Sources(spark, source)
    return tree.find_orphaned_units(
        sources.read("org_units"), sources.read("badge_holders")
    )


def org_headcount_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up badge holder and smartwatch wearer counts from each unit to its ancestors."""
    sources = Sources(spark, source)
    return tree.headcount_rollup(
        sources.read("org_units"),
        sources.read("badge_holders"),
        sources.read("employees"),
    )
