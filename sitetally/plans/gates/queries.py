"""Attendance queries that run directly on a folder of raw tables.

If the underlying job writes output, the query runs it against a scratch target and reads the result back.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from sitetally.plans.gates import (
    analysis,
    exit_model,
    extract,
    presence,
    reports,
    shifts,
    staff,
    title_model,
)
from sitetally.plans.gates.extract import Scope
from sitetally.sinks.scratch import create_scratch_folder
from sitetally.sources.raw import Sources

SCOPE = Scope.of_year(2025)
RUN_DATE = date(2026, 1, 1)
ARRIVAL_CUTOFFS = (datetime(2025, 12, 1), datetime(2025, 12, 16), datetime.max)


def gate_event_extract(
    spark: SparkSession, source: str, scope: Scope = SCOPE
) -> DataFrame:
    """Return in-scope entries and exits with the person's name, job title, function and org unit path."""
    return extract.extract_passes(Sources(spark, source), scope)


def gate_event_drop_audit(
    spark: SparkSession, source: str, scope: Scope = SCOPE
) -> DataFrame:
    """Reconcile the gate event log with the extract by counting kept rows and dropped rows per reason."""
    return extract.audit_dropped_events(Sources(spark, source), scope)


def shift_day_load(spark: SparkSession, source: str, scope: Scope = SCOPE) -> DataFrame:
    """Run the daily load and return one row per person, shift and day, with errors and duration."""
    target = create_scratch_folder(spark)
    shifts.refresh_shift_days(Sources(spark, source), target, scope)
    return shifts.SHIFT_DAYS.read(target)


def shift_day_incremental_merge(
    spark: SparkSession,
    source: str,
    scope: Scope = SCOPE,
    cutoffs: Sequence[datetime] = ARRIVAL_CUTOFFS,
) -> DataFrame:
    """Upsert events batch by batch, including late-arriving ones, and return the resulting shift days."""
    target = create_scratch_folder(spark)
    shifts.merge_arrivals(Sources(spark, source), target, scope, cutoffs)
    return shifts.MERGED_SHIFT_DAYS.read(target)


def shift_report_rows(
    spark: SparkSession, source: str, scope: Scope = SCOPE
) -> DataFrame:
    """Return yesterday's shift days formatted for reporting."""
    sources = Sources(spark, source)
    return reports.shift_report_rows(
        reports.filter_yesterday(shifts.read_shift_days(sources, scope)), sources
    )


def shift_daily_report(
    spark: SparkSession, source: str, scope: Scope = SCOPE, run_date: date = RUN_DATE
) -> DataFrame:
    """Write the attendance report and return yesterday's headcount and failed checks by site."""
    sources = Sources(spark, source)
    target = create_scratch_folder(spark)
    shifts.refresh_shift_days(sources, target, scope)
    return reports.read_daily_report(
        reports.write_daily_report(sources, target, run_date)
    )


def shift_day_text_export(
    spark: SparkSession, source: str, scope: Scope = SCOPE
) -> DataFrame:
    """Write the shift day text export for existing dashboards and read it back."""
    days = shifts.read_shift_days(Sources(spark, source), scope)
    target = create_scratch_folder(spark)
    reports.SHIFT_TEXT_EXPORT.replace(target, reports.shift_days_as_text(days))
    return reports.SHIFT_TEXT_EXPORT.read(target)


def entry_exit_pairs(
    spark: SparkSession, source: str, scope: Scope = SCOPE
) -> DataFrame:
    """Return each person's entry/exit pairs and unmatched passes."""
    return presence.read_stays(Sources(spark, source), scope)


def presence_load(
    spark: SparkSession, source: str, scope: Scope = SCOPE, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily load and return stays split at midnight, with shift, errors and duration."""
    target = create_scratch_folder(spark)
    presence.refresh_presence(Sources(spark, source), target, scope, run_date)
    return presence.PRESENCE.read(target)


def presence_explorer_export(
    spark: SparkSession, source: str, scope: Scope = SCOPE, run_date: date = RUN_DATE
) -> DataFrame:
    """Export yesterday's stays for self-service analysis and read them back."""
    sources = Sources(spark, source)
    target = create_scratch_folder(spark)
    presence.refresh_presence(sources, target, scope, run_date)
    reports.refresh_explorer_export(sources, target)
    return reports.EXPLORER_EXPORT.read(target)


def presence_text_export(
    spark: SparkSession, source: str, scope: Scope = SCOPE, run_date: date = RUN_DATE
) -> DataFrame:
    """Write the presence text export for existing dashboards and read it back."""
    segments = presence.read_presence(Sources(spark, source), scope, run_date)
    target = create_scratch_folder(spark)
    reports.PRESENCE_TEXT_EXPORT.replace(target, reports.presence_as_text(segments))
    return reports.PRESENCE_TEXT_EXPORT.read(target)


def monthly_timesheet(
    spark: SparkSession, source: str, scope: Scope = SCOPE
) -> DataFrame:
    """Return each person's time on site per month, by day and night shift."""
    return presence.monthly_timesheet(
        presence.split_at_midnight(_stays(spark, source, scope))
    )


def site_hourly_occupancy(
    spark: SparkSession, source: str, scope: Scope = SCOPE
) -> DataFrame:
    """Count the people at each site on the hour."""
    return analysis.hourly_occupancy(_stays(spark, source, scope, "path"))


def approx_site_headcount(
    spark: SparkSession, source: str, scope: Scope = SCOPE
) -> DataFrame:
    """Estimate the number of distinct people with gate passes per site, by month and overall."""
    sources = Sources(spark, source)
    passes_df = extract.passes(sources.read("gate_events"), sources, scope)
    return analysis.estimated_headcount(
        passes_df, extract.read_holders_with_path(sources, scope)
    )


def approx_stay_quantiles(
    spark: SparkSession, source: str, scope: Scope = SCOPE
) -> DataFrame:
    """Estimate the median and tail percentiles of stay duration per site and month, which an average would hide."""
    return analysis.stay_quantiles(_stays(spark, source, scope, "path"))


def staff_categories(spark: SparkSession, source: str) -> DataFrame:
    """Classify each badge holder's job title into a staff group by directory lookup and by keyword."""
    sources = Sources(spark, source)
    classified_df = staff.with_staff_groups(sources.read("badge_holders"), sources)
    return classified_df.select(
        "person_id", "position_name", "keyword_group", "directory_group", "staff_group"
    )


def staff_group_model(spark: SparkSession, source: str) -> DataFrame:
    """Predict a staff group for every job title with a model trained on the title directory."""
    return title_model.predict_groups(title_model.split_titles(Sources(spark, source)))


def missing_exit_model(
    spark: SparkSession,
    source: str,
    scope: Scope = SCOPE,
    learn_before: datetime = datetime(2025, 12, 1),
) -> DataFrame:
    """Predict the risk of a missing exit for each entry at or after `learn_before`."""
    return exit_model.score_entries(
        _stays(spark, source, scope, "outstaff"), learn_before
    )


def _stays(
    spark: SparkSession, source: str, scope: Scope, *attributes: str
) -> DataFrame:
    return presence.read_stays(Sources(spark, source), scope, attributes=attributes)
