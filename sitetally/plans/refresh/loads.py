"""Registry of all sixteen loads. Each can be refreshed without accessing another's sources or tables."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from sitetally.operators.sheets import Layout
from sitetally.plans.fleet import layouts
from sitetally.plans.fleet.loads import load_sheet, sheet_table
from sitetally.plans.gates import presence, shifts
from sitetally.plans.gates import queries as gates
from sitetally.plans.gates.extract import Scope
from sitetally.plans.procurement import loads as procurement
from sitetally.plans.watches import activity, manual
from sitetally.plans.watches import queries as watches
from sitetally.runs import RunOptions, Step, run_steps
from sitetally.sinks.folders import Folder
from sitetally.sinks.tables import Table
from sitetally.sources.raw import Sources


@dataclass(frozen=True)
class Settings:
    """Refresh settings. Each load uses only those that apply to it, and the defaults match the load's query."""

    scope: Scope = gates.SCOPE
    system: str | None = None
    run_date: date | None = None


@dataclass(frozen=True)
class NamedLoad:
    table: Table
    refresh: Callable[[Sources, Folder, Settings], None]


def _make_procurement_load(load: procurement.Load) -> NamedLoad:
    return NamedLoad(
        load.table,
        lambda sources, target, _: procurement.refresh_load(sources, target, load),
    )


def _make_sheet_load(layout: Layout) -> NamedLoad:
    return NamedLoad(
        sheet_table(layout),
        lambda sources, target, _: load_sheet(sources, target, layout),
    )


def _refresh_shift_days(sources: Sources, target: Folder, settings: Settings) -> None:
    shifts.refresh_shift_days(
        sources, target, settings.scope, shifts.GATES.of_system(settings.system)
    )


def _refresh_presence(sources: Sources, target: Folder, settings: Settings) -> None:
    run_date = settings.run_date or gates.RUN_DATE
    presence.refresh_presence(
        sources,
        target,
        settings.scope,
        run_date,
        presence.GATES.of_system(settings.system),
    )


def _refresh_activity(sources: Sources, target: Folder, settings: Settings) -> None:
    activity.refresh_activity(sources, target)


def _refresh_manual_counts(
    sources: Sources, target: Folder, settings: Settings
) -> None:
    manual.refresh_manual_daily(sources, target, settings.run_date or watches.RUN_DATE)


LOADS = {
    "procurement_fact_load": _make_procurement_load(procurement.DELIVERIES),
    "procurement_plan_load": _make_procurement_load(procurement.ORDERS),
    "procurement_enlarged_load": _make_procurement_load(procurement.BUDGET),
    "stock_sheet_load": _make_sheet_load(layouts.STOCK),
    "cost_dictionary_load": _make_sheet_load(layouts.COST_ITEMS),
    "service_sheet_load": _make_sheet_load(layouts.SERVICE),
    "client_debt_load": _make_sheet_load(layouts.CLIENT_DEBT),
    "supplier_debt_load": _make_sheet_load(layouts.SUPPLIER_DEBT),
    "vehicle_order_load": _make_sheet_load(layouts.VEHICLE_ORDERS),
    "own_vehicle_cost_load": _make_sheet_load(layouts.OWN_COST),
    "telematics_load": _make_sheet_load(layouts.TELEMATICS),
    "trip_sheet_load": _make_sheet_load(layouts.TRIPS),
    "shift_day_load": NamedLoad(shifts.SHIFT_DAYS, _refresh_shift_days),
    "presence_load": NamedLoad(presence.PRESENCE, _refresh_presence),
    "watch_activity_load": NamedLoad(activity.ACTIVITY, _refresh_activity),
    "watch_manual_daily_load": NamedLoad(manual.MANUAL_DAILY, _refresh_manual_counts),
}


def refresh_one(
    name: str,
    sources: Sources,
    target: Folder,
    settings: Settings = Settings(),
    options: RunOptions | None = None,
) -> DataFrame:
    """Refresh the load `name` with the same retry policy as the daily runs and return the run record."""
    load = LOADS[name]

    def run_load() -> dict:
        load.refresh(sources, target, settings)
        return {"stored_rows": load.table.read(target).count()}

    return run_steps(
        target, name, [Step(name, run_load)], "stored_rows bigint", options
    )
