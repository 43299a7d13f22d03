"""Build the daily fleet report from the tables written by the morning loads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, when, zeroifnull

from sitetally.functions.numbers import stable_sum
from sitetally.operators.joins import union_by_name
from sitetally.plans.fleet import analysis, stock
from sitetally.plans.fleet.layouts import LAYOUTS
from sitetally.plans.fleet.loads import sheet_table
from sitetally.sinks.folders import Folder
from sitetally.sinks.reports import publish_report

# For each sheet, maps headline metric names to the source columns to sum.
_HEADLINE_METRICS = {
    "stock": {"stock_value": "closing_value"},
    "service": {"service_amount": "amount"},
    "own_cost": {"billed_amount": "amount"},
    "client_debt": {"receivable": "debt"},
    "supplier_debt": {"payable": "debt"},
    "telematics": {"mileage": "mileage", "fuel_used": "fuel_used"},
    "vehicle_orders": {"order_count": "total_count"},
    "trips": {"trip_count": "trip_count"},
}

_SORT_COLUMNS = (
    "depot",
    "export_date",
    "total_level",
    "cost_group",
    "cost_item",
    "counterparty",
    "customer",
    "ownership",
    "vehicle",
    "driver",
    "workbook",
    "row_no",
)


def headline(tables: dict[str, DataFrame]) -> DataFrame:
    """Return totals per depot and export. A metric is null if its sheet has no rows, so missing workbooks are visible."""

    def select_metrics(sheet: str) -> DataFrame:
        metric_cols = (
            zeroifnull(column).alias(name)
            for name, column in _HEADLINE_METRICS[sheet].items()
        )
        return tables[sheet].select("workbook", *metric_cols)

    metric_names = [name for metrics in _HEADLINE_METRICS.values() for name in metrics]
    totals = (
        when(count(name) > 0, stable_sum(name)).alias(name) for name in metric_names
    )
    return (
        analysis.with_export_metadata(
            union_by_name(*map(select_metrics, _HEADLINE_METRICS))
        )
        .groupBy("depot", "export_date")
        .agg(*totals)
    )


def write_daily_report(target: Folder) -> Folder:
    """Rebuild and overwrite the full report from the nine stored tables, and return its folder."""
    tables = {layout.sheet: sheet_table(layout).read(target) for layout in LAYOUTS}
    usage = analysis.vehicle_month_usage(
        tables["telematics"], tables["own_cost"], tables["service"]
    )
    datasets = {
        "headline": headline(tables),
        "service_cost_by_group": analysis.service_cost_by_group(
            tables["service"], tables["cost_items"]
        ),
        "debt_ageing_summary": analysis.debt_summary(
            tables["client_debt"], tables["supplier_debt"]
        ),
        "vehicle_month_usage": usage,
        "stock_balance_check": stock.find_balance_mismatches(tables["stock"]),
        "vehicle_order_summary": analysis.order_summary(tables["vehicle_orders"]),
        "trip_sheet_backlog": analysis.trip_backlog(tables["trips"]),
    }
    folder = target / "reports" / "fleet"
    publish_report(folder, datasets, _SORT_COLUMNS)
    return folder
