"""Run the procurement, fleet and workforce jobs. Dates are always given, never taken from the clock."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from sitetally.catalog import QUERIES
from sitetally.functions.times import home_clock
from sitetally.plans.fleet import layouts, stock
from sitetally.plans.fleet import loads as fleet_loads
from sitetally.plans.fleet.report import write_daily_report
from sitetally.plans.gates import presence, shifts
from sitetally.plans.gates import reports as gate_reports
from sitetally.plans.gates.extract import Scope
from sitetally.plans.links import audit as links
from sitetally.plans.procurement import allocation, audit, extract, nightly, variance
from sitetally.plans.procurement import reports as procurement_reports
from sitetally.plans.refresh.loads import LOADS, Settings, refresh_one
from sitetally.plans.workforce import morning
from sitetally.runs import RunFailed, RunOptions
from sitetally.session import build_session
from sitetally.sinks.folders import Folder
from sitetally.sinks.reports import read_report, get_current_report_folder
from sitetally.sinks.versions import Versions
from sitetally.sources import workbooks
from sitetally.sources.jdbc import Database
from sitetally.sources.raw import Sources
from sitetally.streaming import gate_log, headcount, pairs, roll, telematics, watches
from sitetally.streaming.feed import Pace

_SHOWN_ROWS = 40

_PIPELINES = {
    "gate-log": gate_log,
    "roll": roll,
    "watches": watches,
    "telematics": telematics,
}
_YEARLY_PIPELINES = {"pairs": pairs, "headcount": headcount}

_OPTIONS = {
    "--source": {"required": True, "help": "folder of the raw tables"},
    "--target": {
        "required": True,
        "help": "folder of the stored tables, reports and run records",
    },
    "--ingested-cells": {
        "action": "store_true",
        "help": "take sheet cells from ingest-workbooks, not the source",
    },
    "--run-id": {"help": "name of the run; give it again to resume after a stop"},
    "--run-date": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the morning that the run is for",
    },
    "--gate-run-date": {
        "type": date.fromisoformat,
        "help": "the run date of the gate jobs, if it differs",
    },
    "--start": {
        "type": home_clock,
        "help": "the first moment of the gate events to load",
    },
    "--end": {"type": home_clock, "help": "their last moment"},
    "--system": {"help": "the gate system to load instead of the load's usual one"},
    "--shift-system": {
        "help": f"the gate system of the shift days instead of '{shifts.GATES.system}'"
    },
    "--presence-system": {
        "help": f"the gate system of the stays instead of '{presence.GATES.system}'"
    },
    "--year": {"required": True, "type": int},
    "--interval": {
        "help": "keep running and look for files this often, such as '5 minutes'"
    },
    "--files-per-batch": {"type": int},
}

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig()
    try:
        summary = arguments.command(spark or build_session(), arguments)
    except RunFailed as failure:
        raise SystemExit(str(failure)) from failure
    if summary is not None:
        summary.show(_SHOWN_ROWS, truncate=False)


def audit_links(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Quarantine the source rows with a broken reference, and show the columns that have any."""
    sources, target = _resolve_source_and_target(spark, arguments)
    links.audit_foreign_keys(sources, target)
    return (
        links.AUDIT.read(target)
        .filter("unknown_rows + wrong_kind_rows > 0")
        .orderBy("source_table", "source_column")
    )


def procurement_nightly(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Refresh the three procurement loads and the mart."""
    return nightly.run_nightly(
        *_resolve_source_and_target(spark, arguments), _build_run_options(arguments)
    )


def procurement_audit(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Reconcile the sources with the stored loads and mart."""
    sources, target = _resolve_source_and_target(spark, arguments)
    audit.refresh_audit(sources, target)
    return audit.AUDIT.read(target).orderBy("branch", "year_label")


def procurement_weekly(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Write the company-wide report and those of the reader groups from the stored mart."""
    company = procurement_reports.write_weekly_report(
        *_resolve_source_and_target(spark, arguments), arguments.year
    )
    audiences = procurement_reports.write_audience_reports(
        *_resolve_source_and_target(spark, arguments), arguments.year
    )
    print(
        get_current_report_folder(company).path,
        get_current_report_folder(audiences).path,
        sep="\n",
    )
    return read_report(company, "headline")


def procurement_variance(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Write the report on why delivered and ordered cost differ, from the stored loads."""
    report = variance.write_variance_report(Folder(spark, arguments.target))
    print(get_current_report_folder(report).path)
    return read_report(report, "totals").orderBy(*variance.UNIT_YEAR_KEY)


def allocate_deliveries(spark: SparkSession, arguments: Arguments) -> None:
    """Allocate the stored deliveries to the stored order lines."""
    allocation.refresh_allocation(Folder(spark, arguments.target))


def extract_deliveries(spark: SparkSession, arguments: Arguments) -> None:
    """Fetch the delivery lines from a relational database."""
    database = Database.configured(spark, arguments.database)
    target = Folder(spark, arguments.target)
    first_day = date(arguments.year, 1, 1)
    last_day = date(arguments.year, 12, 31)
    extract.extract_deliveries(database, target, first_day, last_day, arguments.slices)


def ingest_workbooks(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Read a folder of workbook files into the cell table, and show the unreadable ones."""
    target = Folder(spark, arguments.target)
    workbooks.ingest_workbooks(Folder(spark, arguments.folder), target)
    return workbooks.UNREADABLE_WORKBOOKS.read(target)


def fleet_morning(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Refresh the nine fleet tables."""
    return fleet_loads.run_morning(
        *_resolve_source_and_target(spark, arguments), _build_run_options(arguments)
    )


def fleet_report(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Write the daily fleet report from the nine stored tables."""
    report = write_daily_report(Folder(spark, arguments.target))
    print(get_current_report_folder(report).path)
    return read_report(report, "headline")


def upsert_stock(spark: SparkSession, arguments: Arguments) -> None:
    """Merge the stored stock sheets into the table of current stock."""
    target = Folder(spark, arguments.target)
    stock.upsert_exports(fleet_loads.sheet_table(layouts.STOCK).read(target), target)


def workforce_morning(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Refresh the gate and watch tables and write their reports. The period defaults to the gates' current year."""
    gate_date = arguments.gate_run_date or arguments.run_date
    return morning.run_morning(
        *_resolve_source_and_target(spark, arguments),
        _resolve_scope(arguments, Scope.of_year((gate_date - timedelta(days=1)).year)),
        gate_date,
        arguments.run_date,
        _build_run_options(arguments),
        shifts.GATES.of_system(arguments.shift_system),
        presence.GATES.of_system(arguments.presence_system),
    )


def refresh(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Refresh one load and leave all other tables alone."""
    settings = Settings(
        _resolve_scope(arguments, Settings().scope),
        arguments.system,
        arguments.run_date,
    )
    return refresh_one(
        arguments.name,
        *_resolve_source_and_target(spark, arguments),
        settings,
        _build_run_options(arguments),
    )


def export_attendance(spark: SparkSession, arguments: Arguments) -> None:
    """Export the two stored attendance tables as all-text CSV."""
    gate_reports.refresh_text_exports(Folder(spark, arguments.target))


def merge_shift_days(spark: SparkSession, arguments: Arguments) -> None:
    """Merge newly arrived gate events into the shift days instead of reloading the year."""
    shifts.merge_arrivals(
        *_resolve_source_and_target(spark, arguments),
        Scope.of_year(arguments.year),
        arguments.cutoffs,
    )


def stream(spark: SparkSession, arguments: Arguments) -> None:
    """Keep a table current as source files arrive."""
    pace = Pace(arguments.interval, arguments.files_per_batch)
    if arguments.name in _PIPELINES:
        running = _PIPELINES[arguments.name].start(
            *_resolve_source_and_target(spark, arguments), pace
        )
    elif arguments.year:
        running = _YEARLY_PIPELINES[arguments.name].start(
            *_resolve_source_and_target(spark, arguments),
            Scope.of_year(arguments.year),
            pace,
        )
    else:
        raise SystemExit(f"the stream {arguments.name} needs --year")
    running.awaitTermination()


def query(spark: SparkSession, arguments: Arguments) -> DataFrame | None:
    """Run a ready-made query on the raw tables, and show or save its result."""
    result = QUERIES[arguments.name](spark, arguments.source)
    if arguments.output is None:
        return result
    result.write.parquet(arguments.output)
    return None


def list_superseded(spark: SparkSession, arguments: Arguments) -> None:
    """Print the data folders or files of a table or report that its current version no longer uses."""
    for path in Versions(Folder(spark, arguments.target) / arguments.name).superseded():
        print(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sitetally", description=__doc__)
    parser.set_defaults(ingested_cells=False)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *options: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        added.set_defaults(command=command)
        for option in options:
            added.add_argument(option, **_OPTIONS[option])
        return added

    add(audit_links, "--source", "--target")
    add(procurement_nightly, "--source", "--target", "--run-id")
    add(procurement_audit, "--source", "--target")
    add(procurement_weekly, "--source", "--target", "--year", "--ingested-cells")
    add(procurement_variance, "--target")
    add(allocate_deliveries, "--target")
    extracting = add(extract_deliveries, "--target", "--year")
    extracting.add_argument(
        "database", help="the NAME in spark.sitetally.jdbc.NAME.url"
    )
    extracting.add_argument(
        "--slices", type=int, default=12, help="number of parallel connections"
    )
    add(ingest_workbooks, "--target").add_argument("folder")
    add(fleet_morning, "--source", "--target", "--run-id", "--ingested-cells")
    add(fleet_report, "--target")
    add(upsert_stock, "--target")
    loading = (
        "--source",
        "--target",
        "--start",
        "--end",
        "--run-id",
        "--ingested-cells",
    )
    add(
        workforce_morning,
        *loading,
        "--run-date",
        "--gate-run-date",
        "--shift-system",
        "--presence-system",
    )
    refreshing = add(refresh, *loading, "--system")
    refreshing.add_argument(
        "name", choices=LOADS, metavar="NAME", help="one of %(choices)s"
    )
    refreshing.add_argument(
        "--run-date", **_OPTIONS["--run-date"] | {"required": False}
    )
    add(export_attendance, "--target")
    merging = add(merge_shift_days, "--source", "--target", "--year")
    merging.add_argument(
        "cutoffs",
        nargs="+",
        type=datetime.fromisoformat,
        help="the UTC ends of all batches so far",
    )
    streaming = add(stream, "--source", "--target", "--interval", "--files-per-batch")
    streaming.add_argument("name", choices=[*_PIPELINES, *_YEARLY_PIPELINES])
    streaming.add_argument("--year", type=int)
    querying = add(query, "--source")
    querying.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of %(choices)s"
    )
    querying.add_argument("--output", help="a new folder for the result as Parquet")
    add(list_superseded, "--target").add_argument(
        "name", help="the table's or report's folder below the target"
    )
    return parser


def _resolve_source_and_target(
    spark: SparkSession, arguments: Arguments
) -> tuple[Sources, Folder]:
    target = Folder(spark, arguments.target)
    given = (
        {"sheet_cells": workbooks.CELLS.read(target)}
        if arguments.ingested_cells
        else {}
    )
    return Sources(spark, arguments.source, given), target


def _resolve_scope(arguments: Arguments, usual: Scope) -> Scope:
    scope = Scope(arguments.start or usual.start, arguments.end or usual.end)
    if scope.start > scope.end:
        raise SystemExit(f"the period from {scope.start} to {scope.end} is empty")
    return scope


def _build_run_options(arguments: Arguments) -> RunOptions:
    return RunOptions(arguments.run_id) if arguments.run_id else RunOptions()
