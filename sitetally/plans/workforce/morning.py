"""The morning workforce refresh: two gate loads and two watch loads, then their reports."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from sitetally.plans.gates import presence, shifts
from sitetally.plans.gates import reports as gate_reports
from sitetally.plans.gates.extract import Gates, Scope, people
from sitetally.plans.watches import activity, manual
from sitetally.plans.watches import reports as watch_reports
from sitetally.runs import RunOptions, Step, run_steps, shared
from sitetally.sinks.folders import Folder
from sitetally.sinks.reports import read_report
from sitetally.sources.raw import Sources


def run_morning(
    sources: Sources,
    target: Folder,
    scope: Scope,
    gate_run_date: date,
    watch_run_date: date,
    options: RunOptions | None = None,
    shift_gates: Gates = shifts.GATES,
    presence_gates: Gates = presence.GATES,
) -> DataFrame:
    """Run all seven steps and return the run record.

    Each report depends only on its own loads, so a gate job failure does not block the watch jobs,
    and vice versa. Every step reads its output back to get a row count.
    """
    get_people = shared(partial(people, sources, scope))

    def shift_day_load() -> DataFrame:
        shifts.refresh_shift_days(sources, target, scope, shift_gates, get_people())
        return shifts.SHIFT_DAYS.read(target)

    def presence_load() -> DataFrame:
        presence.refresh_presence(
            sources, target, scope, gate_run_date, presence_gates, get_people()
        )
        return presence.PRESENCE.read(target)

    def watch_activity_load() -> DataFrame:
        activity.refresh_activity(sources, target)
        return activity.ACTIVITY.read(target)

    def watch_manual_daily_load() -> DataFrame:
        manual.refresh_manual_daily(sources, target, watch_run_date)
        return manual.MANUAL_DAILY.read(target)

    def shift_daily_report() -> DataFrame:
        return gate_reports.read_daily_report(
            gate_reports.write_daily_report(sources, target, gate_run_date)
        )

    def presence_explorer_export() -> DataFrame:
        gate_reports.refresh_explorer_export(sources, target)
        return gate_reports.EXPLORER_EXPORT.read(target)

    def watch_site_report() -> DataFrame:
        return read_report(
            watch_reports.write_site_reports(target, watch_run_date), "balance"
        )

    steps = [
        _make_step(shift_day_load),
        _make_step(presence_load),
        _make_step(watch_activity_load),
        _make_step(watch_manual_daily_load),
        _make_step(shift_daily_report, shift_day_load),
        _make_step(presence_explorer_export, presence_load),
        _make_step(watch_site_report, watch_activity_load, watch_manual_daily_load),
    ]
    return run_steps(
        target, "workforce_morning", steps, "stage string, stored_rows bigint", options
    )


def _make_step(
    action: Callable[[], DataFrame], *upstream_loads: Callable[[], DataFrame]
) -> Step:
    """Build a step named after `action`. Its stage is "report" if it has upstream loads, otherwise "load"."""
    stage = "report" if upstream_loads else "load"
    dependencies = tuple(load.__name__ for load in upstream_loads)
    return Step(
        action.__name__,
        lambda: {"stage": stage, "stored_rows": action().count()},
        dependencies,
    )
