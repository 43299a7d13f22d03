"""Load fleet sheets into typed tables and record data quality issues.

Each sheet type has its own three tables, so loads are independent and can run at any time.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from sitetally.operators.sheets import (
    INSPECTION_SCHEMA,
    Layout,
    inspect_sheet_headers,
    read_sheet,
    find_unparseable_numbers,
)
from sitetally.plans.fleet.layouts import LAYOUTS
from sitetally.runs import RunOptions, Step, run_steps, run_concurrently
from sitetally.sinks.folders import Folder
from sitetally.sinks.tables import Table
from sitetally.sources.raw import Sources

_QUARANTINE_SCHEMA = "workbook string, sheet string, row_no int, col_no int, column_name string, cell_text string"
_METRICS_SCHEMA = "workbooks bigint, rejected_workbooks bigint, stored_rows bigint"


def sheet_table(layout: Layout) -> Table:
    return Table(f"fleet_{layout.sheet}", layout.schema)


def inspection_table(layout: Layout) -> Table:
    """Return the sheet's validation table, one row per workbook. Those not `accepted` lack a header and were not loaded."""
    return Table(f"fleet_{layout.sheet}_inspections", INSPECTION_SCHEMA)


def quarantine_table(layout: Layout) -> Table:
    """Return the quarantine table for unparseable cells in numeric columns."""
    return Table(f"fleet_{layout.sheet}_quarantine", _QUARANTINE_SCHEMA)


def refresh_inspections(cells: DataFrame, target: Folder, layout: Layout) -> DataFrame:
    inspection_table(layout).replace(target, inspect_sheet_headers(cells, [layout]))
    return inspection_table(layout).read(target)


def refresh_quarantine(
    cells: DataFrame, target: Folder, layout: Layout, inspected: DataFrame
) -> None:
    quarantine_table(layout).replace(
        target, find_unparseable_numbers(cells, [layout], inspected)
    )


def load_sheet(sources: Sources, target: Folder, layout: Layout) -> None:
    """Refresh the tables for one sheet type. Within an attempt, headers and rows are read from the same source files."""
    sheet_table(layout).create_if_missing(target)
    cells = sources.read("sheet_cells")
    inspected = refresh_inspections(cells, target, layout)
    run_concurrently(
        sources.spark,
        lambda: sheet_table(layout).replace(
            target, read_sheet(cells, layout, inspected)
        ),
        partial(refresh_quarantine, cells, target, layout, inspected),
    )


def run_morning(
    sources: Sources, target: Folder, options: RunOptions | None = None
) -> DataFrame:
    """Refresh all nine tables and return the run record.

    A failed load keeps its previous table and does not block the others. The run record counts
    rejected workbooks; `inspection_table` lists them with their missing headers.
    """

    def load_step(layout: Layout) -> dict:
        load_sheet(sources, target, layout)
        metrics = (
            inspection_table(layout)
            .read(target)
            .agg(
                count("*").alias("workbooks"),
                count_if(~col("accepted")).alias("rejected_workbooks"),
            )
        )
        return metrics.first().asDict() | {
            "stored_rows": sheet_table(layout).read(target).count()
        }

    steps = [Step(layout.sheet, partial(load_step, layout)) for layout in LAYOUTS]
    return run_steps(target, "fleet_morning", steps, _METRICS_SCHEMA, options)
