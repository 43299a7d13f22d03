"""The daily attendance report and the exports of the two attendance tables."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    split,
    trim,
    when,
    year,
)

from sitetally.functions.numbers import sum_columns
from sitetally.functions.text import YES, concat_ws_strict, split_part
from sitetally.functions.times import (
    home_iso_text,
    local_to_utc,
    format_timestamp,
    short_date_text,
)
from sitetally.operators.joins import lookup
from sitetally.operators.ordering import number_rows
from sitetally.operators.rules import build_keyword_rule_set
from sitetally.plans.gates.marks import YESTERDAY
from sitetally.plans.gates.presence import PRESENCE
from sitetally.plans.gates.shifts import SHIFT_DAYS
from sitetally.plans.gates.staff import with_staff_groups
from sitetally.sinks.folders import Folder
from sitetally.sinks.reports import publish_report, read_report
from sitetally.sinks.scratch import materialize
from sitetally.sinks.tables import Table, conform_to_schema
from sitetally.sources.raw import Sources

# Employer type labels: in-house staff, agency staff and subcontractors.
OWN_FORCES = "Собственные силы"
AGENCY = "Аутстаферы"
SUBCONTRACTOR = "Субподряд"

# Pass status labels: entry present, exit present, check failed.
_HAS_ENTRY = "Есть вход"
_HAS_EXIT = "Есть выход"
_CHECK_FAILED = "Не прошли проверку"

# Name of the org units that dismissed employees are assigned to.
_DISMISSED_UNIT = "Уволенные"

_REPORT_KEY = ["site", "group_type", "shift"]

_REPORT_ROWS_SCHEMA = (
    "full_name string, outstaff string, position_name string, function_name string, path string, shift string, "
    "shift_date date, site string, company string, section string, staff_group string, group_type string, "
    "dismissed boolean, entry_shown timestamp_ntz, exit_shown timestamp_ntz, pass_text string, entry_status string, "
    "exit_status string, error string, failed boolean, entry_year int, day_text string, duration string, "
    "average_hour int"
)

EXPLORER_EXPORT = Table(
    "exports/presence_explorer",
    "first_event_id bigint, piece int, site string, company string, section string, full_name string, outstaff string, "
    "position_name string, staff_group string, group_type string, shift string, work_date date, day_text string, "
    "dismissed boolean, entry_shown timestamp_ntz, exit_shown timestamp_ntz, error string, failed boolean, "
    "duration string, average_hour double",
)

PRESENCE_TEXT_EXPORT = Table(
    "exports/presence_text",
    "first_event_id bigint, piece int, full_name string, position_name string, path string, date_text string, "
    "shift string, entry_text string, exit_text string, error string, day_flag string, duration string",
    file_format="csv",
)

SHIFT_TEXT_EXPORT = Table(
    "exports/shift_days_text",
    "full_name string, outstaff string, position_name string, function_name string, path string, date_text string, "
    "shift string, entry_text string, exit_text string, error string, day_flag string, duration string, "
    "average_hour string",
    file_format="csv",
)


def filter_yesterday(df: DataFrame) -> DataFrame:
    return df.filter(col("day_flag") == YESTERDAY)


def with_employers(days: DataFrame, sources: Sources) -> DataFrame:
    """Add org hierarchy levels, the employer type (`group_type`) and display columns to shift days."""
    org_levels = {
        "site": trim(split_part("path", "/", 1)),
        "company": split_part("path", "/", 2),
        "section": array_join(F.slice(split("path", "/"), 3, 5), "//"),
    }
    classified_df = build_keyword_rule_set(
        sources.rules("company"), "company"
    ).classify(days.withColumns(org_levels), "employer")
    type_by_company = when(col("employer") == "own", OWN_FORCES).when(
        col("employer") == "outstaff", AGENCY
    )
    return classified_df.withColumns(
        _display_columns("shift_date")
        | {"group_type": type_by_company.otherwise(SUBCONTRACTOR)}
    )


def shift_report_rows(days: DataFrame, sources: Sources) -> DataFrame:
    """Build report rows by adding the staff group and check statuses to the output of `with_employers`."""
    entry_time = col("entry_time")
    exit_time = col("exit_time")
    derived_columns = {
        "pass_text": concat_ws_strict(
            " / ",
            format_timestamp(col("entry_shown")),
            format_timestamp(col("exit_shown")),
        ),
        "entry_status": when(entry_time.isNull(), _CHECK_FAILED).otherwise(_HAS_ENTRY),
        "exit_status": when(exit_time.isNull(), _CHECK_FAILED).otherwise(_HAS_EXIT),
        "entry_year": year(entry_time),
    }
    return conform_to_schema(
        with_staff_groups(with_employers(days, sources), sources).withColumns(
            derived_columns
        ),
        _REPORT_ROWS_SCHEMA,
    )


def attendance_by_site(report_rows: DataFrame) -> DataFrame:
    """Aggregate headcount and failed checks by site, employer type and shift, and rank the sites on each metric."""
    metrics = ["headcount", "failed_count"]
    headcount = count_distinct("full_name").alias("headcount")
    failed_count = count_if("failed").alias("failed_count")
    counts = materialize(report_rows.groupBy(*_REPORT_KEY).agg(headcount, failed_count))
    totals = (
        counts.unpivot("site", metrics, "figure", "total")
        .groupBy("figure", "site")
        .agg(*sum_columns("total"))
    )
    ranks = (
        number_rows(totals, "rank", [desc("total"), "site"], within=["figure"])
        .groupBy("site")
        .pivot("figure", metrics)
        .max("rank")
        .selectExpr(
            "site",
            "int(headcount) AS headcount_rank",
            "int(failed_count) AS failed_rank",
        )
    )
    return lookup(counts, ranks, "site")


def write_daily_report(sources: Sources, target: Folder, run_date: date) -> Folder:
    """Overwrite the attendance report for `run_date` from the stored shift days and return its folder."""
    metrics_df = attendance_by_site(
        with_employers(filter_yesterday(SHIFT_DAYS.read(target, [YESTERDAY])), sources)
    )
    folder = target / "reports" / "attendance" / run_date.isoformat()
    datasets = {
        "headcount": metrics_df.select(*_REPORT_KEY, "headcount", "headcount_rank"),
        "failed_checks": metrics_df.select(*_REPORT_KEY, "failed_count", "failed_rank"),
    }
    publish_report(
        folder, datasets, order=("headcount_rank", "failed_rank", *_REPORT_KEY)
    )
    return folder


def read_daily_report(folder: Folder) -> DataFrame:
    """Read both datasets of a published attendance report and join them on the report key."""
    joined_df = read_report(folder, "headcount").join(
        read_report(folder, "failed_checks"), _REPORT_KEY
    )
    return joined_df.select(
        *_REPORT_KEY, "headcount", "failed_count", "headcount_rank", "failed_rank"
    )


def build_explorer_rows(segments: DataFrame, sources: Sources) -> DataFrame:
    """Build presence rows for self-service analysis. Agency staff are identified by `outstaff`, not by company."""
    path = coalesce("path", lit(""))
    org_levels = {
        name: trim(split_part(path, "/", level))
        for level, name in enumerate(("site", "company", "section"), 1)
    }
    in_house_rules = build_keyword_rule_set(
        sources.rules("company").filter("label = 'own'"), "company"
    )
    classified_df = with_staff_groups(
        in_house_rules.classify(segments.withColumns(org_levels), "employer"), sources
    )
    type_by_person = when(col("outstaff") == YES, AGENCY).otherwise(SUBCONTRACTOR)
    group_type = when(isnotnull("employer"), OWN_FORCES).otherwise(type_by_person)
    return conform_to_schema(
        classified_df.withColumns(
            _display_columns("work_date") | {"group_type": group_type}
        ),
        EXPLORER_EXPORT.schema,
    )


def refresh_explorer_export(sources: Sources, target: Folder) -> None:
    EXPLORER_EXPORT.replace(
        target,
        build_explorer_rows(
            filter_yesterday(PRESENCE.read(target, [YESTERDAY])), sources
        ),
    )


def presence_as_text(segments: DataFrame) -> DataFrame:
    """Format rows for PRESENCE_TEXT_EXPORT, filling nulls with the placeholders that existing dashboards expect."""
    text_columns = {
        "date_text": col("work_date").cast("string"),
        "entry_text": home_iso_text(col("entry_time")),
        "exit_text": home_iso_text(col("exit_time")),
    }
    null_placeholders = {
        "entry_text": "nan",
        "exit_text": "nan",
        "position_name": "None",
        "path": "None",
        "duration": "None",
    }
    return segments.withColumns(text_columns).fillna(null_placeholders)


def shift_days_as_text(days: DataFrame) -> DataFrame:
    """Format rows for SHIFT_TEXT_EXPORT. Downstream dashboards expect '-' for a missing time."""
    text_columns = {
        "date_text": col("shift_date").cast("string"),
        "entry_text": format_timestamp(col("entry_time")),
        "exit_text": format_timestamp(col("exit_time")),
        "average_hour": col("average_hour").cast("string"),
    }
    null_placeholders = {
        "entry_text": "-",
        "exit_text": "-",
        "error": "None",
        "average_hour": "None",
    }
    return days.withColumns(text_columns).fillna(null_placeholders)


def refresh_text_exports(target: Folder) -> None:
    """Overwrite both text exports from the stored attendance tables."""
    PRESENCE_TEXT_EXPORT.replace(target, presence_as_text(PRESENCE.read(target)))
    SHIFT_TEXT_EXPORT.replace(target, shift_days_as_text(SHIFT_DAYS.read(target)))


def _display_columns(date_column: str) -> dict[str, Column]:
    """Return the display columns shared by both report formats, with times converted from the home time zone to UTC."""
    return {
        "dismissed": col("path").endswith(_DISMISSED_UNIT).eqNullSafe(True),
        "entry_shown": local_to_utc(col("entry_time")),
        "exit_shown": local_to_utc(col("exit_time")),
        "failed": isnull("entry_time") | isnull("exit_time"),
        "day_text": short_date_text(col(date_column)),
    }
