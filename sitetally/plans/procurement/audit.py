"""Source-to-target reconciliation for the procurement tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, zeroifnull

from sitetally.operators.joins import union_by_name
from sitetally.plans.procurement.loads import (
    BUDGET,
    DELIVERIES,
    LOADS,
    ORDERS,
    Load,
    read_enriched_lines,
)
from sitetally.plans.procurement.mart import MART, year_label
from sitetally.sinks.folders import Folder
from sitetally.sinks.tables import Table
from sitetally.sources.raw import Sources

_MONEY_TYPE = "decimal(24,2)"

AUDIT = Table(
    "procurement_audit",
    "branch string, year_label string, source_rows bigint, loaded_rows bigint, row_gap bigint, "
    f"source_cost {_MONEY_TYPE}, mart_cost {_MONEY_TYPE}, cost_gap {_MONEY_TYPE}, reconciled boolean",
)


def reconcile(sources: Sources, target: Folder) -> DataFrame:
    """Compare source row counts with the loaded tables and source costs with the mart, per load and year.

    For deliveries, `cost_gap` is the cost duplicated in the mart by join fan-out when the order
    lines for one item have different plan flags.
    """
    source_df = union_by_name(
        *(
            _select_audit_columns(read_enriched_lines(sources, load, only=()), load)
            for load in LOADS
        )
    )
    loaded_df = union_by_name(
        *(_select_audit_columns(load.table.read(target), load) for load in LOADS)
    )
    branch_by_measure = {"e_c": BUDGET.name, "p_c": ORDERS.name, "f_c": DELIVERIES.name}
    mart_df = (
        MART.read(target)
        .select("year_label", *branch_by_measure)
        .withColumnsRenamed(branch_by_measure)
    )
    combined = union_by_name(
        source_df.withColumnsRenamed({"line_id": "source_rows", "cost": "source_cost"}),
        loaded_df.withColumnRenamed("line_id", "loaded_rows"),
        mart_df.unpivot("year_label", None, "branch", "mart_cost"),
    )
    row_counts = [count(name).alias(name) for name in ("source_rows", "loaded_rows")]
    return (
        combined.groupBy("branch", "year_label")
        .agg(*row_counts, _sum_money("source_cost"), _sum_money("mart_cost"))
        .filter("source_rows > 0")
        .withColumn("row_gap", expr("loaded_rows - source_rows"))
        .withColumn("cost_gap", expr("mart_cost - source_cost").cast(_MONEY_TYPE))
        .withColumn("reconciled", expr("row_gap = 0 AND cost_gap = 0"))
    )


def refresh_audit(sources: Sources, target: Folder) -> None:
    """Write the reconciliation results. Previous results are retained as earlier table versions."""
    AUDIT.replace(target, reconcile(sources, target))


def _select_audit_columns(lines: DataFrame, load: Load) -> DataFrame:
    year = year_label(col("year_text")).alias("year_label")
    return lines.select(lit(load.name).alias("branch"), year, "line_id", "cost")


def _sum_money(column: str) -> Column:
    return (
        zeroifnull(F.sum(col(column).cast(_MONEY_TYPE))).cast(_MONEY_TYPE).alias(column)
    )
