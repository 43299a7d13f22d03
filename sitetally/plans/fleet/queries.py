"""Fleet queries that run directly on a folder of raw tables.

Queries backed by a job that writes output run it against a scratch target and read the result back.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sitetally.operators import sheets
from sitetally.operators.joins import union_by_name
from sitetally.operators.sheets import SHEET_KEY, Layout
from sitetally.plans.fleet import analysis, fuel, layouts, loads, report, stock
from sitetally.plans.fleet.layouts import LAYOUTS
from sitetally.runs import run_concurrently
from sitetally.sinks.reports import read_report
from sitetally.sinks.scratch import materialize, create_scratch_folder
from sitetally.sources.raw import Sources


def stock_sheet_load(spark: SparkSession, source: str) -> DataFrame:
    """Load warehouse stock: opening balance, receipts, issues and closing balance per article."""
    return _load_and_read(spark, source, layouts.STOCK)


def cost_dictionary_load(spark: SparkSession, source: str) -> DataFrame:
    """Load the mapping from vehicle cost items to cost groups."""
    return _load_and_read(spark, source, layouts.COST_ITEMS)


def service_sheet_load(spark: SparkSession, source: str) -> DataFrame:
    """Load service, wash and tyre costs per vehicle and cost item."""
    return _load_and_read(spark, source, layouts.SERVICE)


def client_debt_load(spark: SparkSession, source: str) -> DataFrame:
    """Load client receivables by ageing bucket."""
    return _load_and_read(spark, source, layouts.CLIENT_DEBT)


def supplier_debt_load(spark: SparkSession, source: str) -> DataFrame:
    """Load supplier payables by ageing bucket."""
    return _load_and_read(spark, source, layouts.SUPPLIER_DEBT)


def vehicle_order_load(spark: SparkSession, source: str) -> DataFrame:
    """Load vehicle orders with their status counts."""
    return _load_and_read(spark, source, layouts.VEHICLE_ORDERS)


def own_vehicle_cost_load(spark: SparkSession, source: str) -> DataFrame:
    """Load billed hours and amounts for fleet-owned vehicles."""
    return _load_and_read(spark, source, layouts.OWN_COST)


def telematics_load(spark: SparkSession, source: str) -> DataFrame:
    """Load daily mileage, engine time and fuel per vehicle."""
    return _load_and_read(spark, source, layouts.TELEMATICS)


def trip_sheet_load(spark: SparkSession, source: str) -> DataFrame:
    """Load the submitted trip sheets."""
    return _load_and_read(spark, source, layouts.TRIPS)


def fleet_morning_run(spark: SparkSession, source: str) -> DataFrame:
    """Run the nine morning loads and return the workbook, rejected workbook and stored row counts for each."""
    run_record = loads.run_morning(Sources(spark, source), create_scratch_folder(spark))
    return run_record.selectExpr(
        "step AS sheet", "workbooks", "rejected_workbooks", "stored_rows"
    )


def sheet_header_names(spark: SparkSession, source: str) -> DataFrame:
    """Return normalized column names for every fleet sheet, handling blank and duplicate headers."""
    return sheets.normalize_header_names(_read_cells(spark, source), LAYOUTS)


def sheet_layout_check(spark: SparkSession, source: str) -> DataFrame:
    """Check each fleet sheet for missing headers or a missing period stamp, and count its data rows."""
    cells = _read_cells(spark, source)
    inspected = sheets.inspect_sheet_headers(cells, LAYOUTS).join(
        sheets.count_data_rows(cells, LAYOUTS), SHEET_KEY, "left"
    )
    return inspected.drop("headers", "report_stamp").fillna({"data_rows": 0})


def sheet_cast_rejects(spark: SparkSession, source: str) -> DataFrame:
    """Return the quarantined cells that failed numeric parsing, with their source locations."""
    cells = _read_cells(spark, source)
    target = create_scratch_folder(spark)

    def load_quarantine(layout: Layout) -> DataFrame:
        loads.refresh_quarantine(
            cells, target, layout, loads.refresh_inspections(cells, target, layout)
        )
        return loads.quarantine_table(layout).read(target)

    return union_by_name(
        *run_concurrently(
            spark, *(partial(load_quarantine, layout) for layout in LAYOUTS)
        )
    )


def service_cost_by_group(spark: SparkSession, source: str) -> DataFrame:
    """Return service costs by cost group and item, with subtotals and a grand total."""
    return analysis.service_cost_by_group(
        *_read_sheets(spark, source, layouts.SERVICE, layouts.COST_ITEMS)
    )


def debt_ageing_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return each counterparty's receivables, payables and net balance across all depots."""
    return analysis.debt_summary(
        *_read_sheets(spark, source, layouts.CLIENT_DEBT, layouts.SUPPLIER_DEBT)
    )


def vehicle_month_usage(spark: SparkSession, source: str) -> DataFrame:
    """Return mileage, fuel, billed work and service cost for each vehicle and monthly export."""
    return analysis.vehicle_month_usage(
        *_read_sheets(
            spark, source, layouts.TELEMATICS, layouts.OWN_COST, layouts.SERVICE
        )
    )


def vehicle_order_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return order status counts and the top rejection reason by export date, customer and ownership."""
    return analysis.order_summary(*_read_sheets(spark, source, layouts.VEHICLE_ORDERS))


def trip_sheet_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Summarize outstanding trip sheets and submission delays per depot and driver."""
    return analysis.trip_backlog(*_read_sheets(spark, source, layouts.TRIPS))


def fleet_daily_report(spark: SparkSession, source: str) -> DataFrame:
    """Write the fleet report from the nine stored tables and return each depot's headline metrics per export."""
    target = create_scratch_folder(spark)
    loads.run_morning(Sources(spark, source), target)
    return read_report(report.write_daily_report(target), "headline")


def text_timestamp_parse(spark: SparkSession, source: str) -> DataFrame:
    """Parse trip finish times from mixed-format text and convert them to the report formats."""
    return analysis.trip_finish_times(*_read_sheets(spark, source, layouts.TRIPS))


def stock_balance_check(spark: SparkSession, source: str) -> DataFrame:
    """Return the stock records whose closing balance does not reconcile with their movements."""
    return stock.find_balance_mismatches(*_read_sheets(spark, source, layouts.STOCK))


def stock_snapshot_upsert(spark: SparkSession, source: str) -> DataFrame:
    """Upsert all exports and return the current stock, including articles that are no longer listed."""
    target = create_scratch_folder(spark)
    stock.upsert_exports(*_read_sheets(spark, source, layouts.STOCK), target)
    return stock.CURRENT_STOCK.read(target).drop("workbook", "row_no")


def fuel_use_model(spark: SparkSession, source: str) -> DataFrame:
    """Return telematics readings with fuel use predicted from mileage by each vehicle's regression model."""
    readings = materialize(
        fuel.filter_valid_readings(*_read_sheets(spark, source, layouts.TELEMATICS))
    )
    return fuel.expected_fuel(readings, fuel.fit_fuel_regressions(readings))


def _read_cells(spark: SparkSession, source: str) -> DataFrame:
    return Sources(spark, source).read("sheet_cells")


def _read_sheets(spark: SparkSession, source: str, *wanted: Layout) -> list[DataFrame]:
    """Read the sheets without their period stamps, which require a join and are not used by any analysis."""
    cells = _read_cells(spark, source)
    return [sheets.read_sheet(cells, replace(layout, stamp=None)) for layout in wanted]


def _load_and_read(spark: SparkSession, source: str, layout: Layout) -> DataFrame:
    target = create_scratch_folder(spark)
    loads.load_sheet(Sources(spark, source), target, layout)
    return loads.sheet_table(layout).read(target)
