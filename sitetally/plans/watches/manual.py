"""Daily device counts that each site enters manually in a workbook."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from sitetally.functions.times import parse_iso_date
from sitetally.operators.joins import Salt, lookup, union_by_name
from sitetally.operators.sheets import Layout, number, read_sheet, text
from sitetally.operators.skew import HotKeys
from sitetally.runs import run_concurrently
from sitetally.sinks.folders import Folder
from sitetally.sinks.incremental import by_month
from sitetally.sinks.scratch import materialize
from sitetally.sinks.tables import Table, conform_to_schema
from sitetally.sources.raw import Sources

# Watch inventory per site and day.
DEVICE_SHEET = Layout(
    "DailyTable1",
    header_row=0,
    lenient=True,
    fields=(
        text("dt", "Date"),
        text("project", "Project"),
        number("devices", "Devices"),
        number("no_bumper", "NoBumper"),
        number("damaged", "Damaged"),
        number("lost", "Lost"),
        number("charging_fault", "ChargingFault"),
        number("technical_fault", "TechnicalFault"),
    ),
)

# Watch demand per company, site and day.
NEED_SHEET = Layout(
    "DailyTable2",
    header_row=0,
    lenient=True,
    fields=(
        text("dt", "Date"),
        text("project", "Project"),
        text("org", "Division"),
        number("needed", "Needed"),
    ),
)

MANUAL_DAILY = Table(
    "watch_manual_daily",
    "dt date, project string, org string, needed bigint, devices bigint, no_bumper bigint, damaged bigint, "
    "lost bigint, charging_fault bigint, technical_fault bigint",
    partition=by_month("dt"),
)

_SITE_DAY_KEY = ["dt", "project"]


def build_manual_daily(cells: DataFrame, run_date: date) -> DataFrame:
    """Join each company's daily demand to its site's inventory for dates before `run_date`.

    Duplicate entries for a day cause join fan-out. Either sheet may contain the duplicates,
    so the left join is implemented as an inner join plus an anti join: Spark can split
    a skewed key on both sides of an inner join.
    """
    read_tasks = (
        partial(_read_counts, cells, layout, run_date)
        for layout in (NEED_SHEET, DEVICE_SHEET)
    )
    demand, inventory = run_concurrently(cells.sparkSession, *read_tasks)
    salt = Salt("row_no", HotKeys(demand, _SITE_DAY_KEY))
    matched = lookup(
        demand, inventory.drop("row_no"), _SITE_DAY_KEY, "inner", salt=salt
    )
    unmatched = lookup(
        demand,
        inventory.select(*_SITE_DAY_KEY).distinct(),
        _SITE_DAY_KEY,
        "left_anti",
        salt=salt,
    )
    return conform_to_schema(
        union_by_name(matched, unmatched).fillna(0), MANUAL_DAILY.schema
    )


def refresh_manual_daily(sources: Sources, target: Folder, run_date: date) -> None:
    MANUAL_DAILY.replace(
        target, build_manual_daily(sources.read("sheet_cells"), run_date)
    )


def _read_counts(cells: DataFrame, layout: Layout, run_date: date) -> DataFrame:
    count_columns = {
        field.name: col(field.name).try_cast("bigint")
        for field in layout.fields
        if field.numeric
    }
    parsed = read_sheet(cells, layout).withColumns(
        count_columns | {"dt": parse_iso_date(col("dt"))}
    )
    return materialize(
        parsed.filter((col("dt") < run_date) & isnotnull("project")).drop("workbook")
    )
