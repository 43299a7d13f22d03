"""Watch queries that run directly on a directory of raw tables.

Queries backed by a job that writes output run it against a scratch target and read the result back.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sitetally.plans.watches import activity, crosscheck, manual, reports
from sitetally.plans.watches.reports import (
    current_month_range,
    yesterday_range,
    two_month_range,
)
from sitetally.runs import run_concurrently
from sitetally.sinks.reports import read_report
from sitetally.sinks.scratch import create_scratch_folder
from sitetally.sources.raw import Sources

RUN_DATE = date(2026, 1, 15)


def watch_activity_load(spark: SparkSession, source: str) -> DataFrame:
    """Run the activity load and return each assignment with that day's corrected durations and percentages."""
    target = create_scratch_folder(spark)
    activity.refresh_activity(Sources(spark, source), target)
    return activity.ACTIVITY.read(target)


def watch_manual_daily_load(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load the manually recorded daily counts for all sites and return the stored rows."""
    target = create_scratch_folder(spark)
    manual.refresh_manual_daily(Sources(spark, source), target, run_date)
    return manual.MANUAL_DAILY.read(target)


def dense_load_ids(spark: SparkSession, source: str) -> DataFrame:
    """Return assignments with deterministic, consecutive IDs starting at 0, latest day first."""
    return activity.assign_row_ids(Sources(spark, source).read("watch_assignments"))


def watch_reading_audit(spark: SparkSession, source: str) -> DataFrame:
    """Audit which watch readings are loaded into the activity table and why the rest are excluded."""
    sources = Sources(spark, source)
    return activity.audit_readings(
        sources.read("watch_readings"), sources.read("watch_assignments")
    )


def watch_site_report(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write the seven report datasets for every site and return yesterday's device balance."""
    sources = Sources(spark, source)
    target = create_scratch_folder(spark)
    run_concurrently(
        spark,
        lambda: activity.refresh_activity(sources, target),
        lambda: manual.refresh_manual_daily(sources, target, run_date),
    )
    return read_report(reports.write_site_reports(target, run_date), "balance")


def watch_report_base(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the base dataset for the watch reports: the union of watch activity and manual counts."""
    return _build_base(Sources(spark, source), run_date)


def unreturned_watches(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """List the employees at each site who have not returned a watch issued yesterday."""
    issued_df = activity.filter_date_range(
        Sources(spark, source).read("watch_assignments"),
        "assign_time",
        yesterday_range(run_date),
    )
    return reports.unreturned(activity.deduplicate_assignments(issued_df), run_date)


def watch_attendance_by_org(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare yesterday's issued and expected watch counts per site and company."""
    return reports.attendance_by_org(
        _build_base(Sources(spark, source), run_date, yesterday_range(run_date)),
        run_date,
    )


def watch_plan_fact_daily(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare usable and issued watch counts per site and day of the current month."""
    return reports.plan_fact_daily(
        _build_base(Sources(spark, source), run_date, current_month_range(run_date)),
        run_date,
    )


def work_share_trend(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare each company's daily work percentage with its average for the previous month."""
    return reports.work_share_trend(
        activity.read_activity(Sources(spark, source), two_month_range(run_date)),
        run_date,
    )


def low_activity_daily_count(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count shifts with low work time or high idle time per site and day of the current month."""
    activity_df = activity.read_activity(
        Sources(spark, source), current_month_range(run_date)
    )
    return reports.low_activity_counts(activity_df, run_date)


def low_activity_list(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """List employees with low work time or high idle time yesterday, with their durations and percentages."""
    return reports.low_activity_list(
        activity.read_activity(Sources(spark, source), yesterday_range(run_date)),
        run_date,
    )


def watch_gate_crosscheck(spark: SparkSession, source: str) -> DataFrame:
    """Find employees who passed a gate but were not issued a watch, and vice versa."""
    return crosscheck.crosscheck_gates(Sources(spark, source))


def _build_base(
    sources: Sources, run_date: date, days: activity.DateRange | None = None
) -> DataFrame:
    manual_df = manual.build_manual_daily(sources.read("sheet_cells"), run_date)
    return reports.build_report_base(activity.read_activity(sources, days), manual_df)
