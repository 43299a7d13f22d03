"""Watch assignments enriched with recorded break, movement and work time."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_last,
    expr,
    isnull,
    least,
    lit,
    when,
    xxhash64,
)

from sitetally.functions.times import HOUR_S, start_of_day, parse_clock_seconds
from sitetally.operators.joins import Salt, lookup
from sitetally.operators.ordering import number_rows
from sitetally.operators.skew import HotKeys
from sitetally.sinks.folders import Folder
from sitetally.sinks.incremental import by_month
from sitetally.sinks.tables import Table, conform_to_schema
from sitetally.sources.raw import Sources

# Maps each counter to its activity type and the seconds to subtract from readings over six hours.
_COUNTERS = {
    "break": ("Break", 3070),
    "move": ("Movements", 350),
    "work": ("Work", 180),
}
_CORRECTION_THRESHOLD_S = 6 * HOUR_S

SECONDS_COLUMNS = [f"{counter}_s" for counter in _COUNTERS]
SHARE_COLUMNS = [f"{counter}_pct" for counter in _COUNTERS]
EMPLOYEE_DAY_KEY = ["employee_id", "dt"]

# A shift is flagged as low activity below this work percentage or above this break percentage.
LEAST_WORK_PCT, MOST_BREAK_PCT = 15, 60

# Start date (inclusive) and end date (exclusive).
DateRange = tuple[date, date]

ACTIVITY = Table(
    "watch_activity",
    "dt date, employee_id bigint, full_name string, has_smartwatch int, profession string, project string, "
    "division string, assign_time timestamp_ntz, return_time timestamp_ntz, shift string, manager string, "
    "break_s bigint, move_s bigint, work_s bigint, total_s bigint, "
    "break_pct int, move_pct int, work_pct int, total_pct int",
    partition=by_month("dt"),
    sort_by="dt",
)


def deduplicate_assignments(assignments: DataFrame) -> DataFrame:
    """Deduplicate assignments and add their date as `dt`. They have no key, so a `fingerprint` hash identifies each."""
    deduplicated = assignments.distinct().withColumn(
        "fingerprint", xxhash64(*assignments.columns)
    )
    return _with_date(deduplicated, "assign_time").withColumnRenamed(
        "name", "full_name"
    )


def correct_readings(readings: DataFrame) -> DataFrame:
    """Return each reading keyed by employee and date, with its corrected duration in one of SECONDS_COLUMNS."""
    raw_seconds, counter_columns = col("shown"), []
    for counter, (activity_type, correction_s) in _COUNTERS.items():
        corrected = when(
            raw_seconds > _CORRECTION_THRESHOLD_S, raw_seconds - correction_s
        ).otherwise(raw_seconds)
        counter_columns.append(
            when(col("activity_type") == activity_type, corrected).alias(f"{counter}_s")
        )
    parsed = readings.withColumn("shown", parse_clock_seconds(col("activity_time")))
    return (
        _with_date(parsed, "start_date")
        .dropna(subset=EMPLOYEE_DAY_KEY)
        .select(*EMPLOYEE_DAY_KEY, *counter_columns)
    )


def aggregate_daily_counters(corrected_readings: DataFrame) -> DataFrame:
    """Take the maximum of each counter per employee and day, since interim uploads hold partial totals."""
    return corrected_readings.groupBy(*EMPLOYEE_DAY_KEY).agg(
        *(F.max(name).alias(name) for name in SECONDS_COLUMNS)
    )


def with_activity(
    employee_days: DataFrame, counters: DataFrame, salt: Salt = Salt("assign_time")
) -> DataFrame:
    """Add the daily SECONDS_COLUMNS (0 if missing), their total, and each one's share as an integer percentage."""
    joined = lookup(employee_days, counters, EMPLOYEE_DAY_KEY, salt=salt).fillna(
        0, SECONDS_COLUMNS
    )
    # The values are small enough that floating-point division gives a .5 tie exactly when the true quotient does.
    shares = {
        f"{counter}_pct": expr(
            f"if(total_s = 0, 0, int(rint(100 * {counter}_s / total_s)))"
        )
        for counter in (*_COUNTERS, "total")
    }
    return joined.withColumn("total_s", expr(" + ".join(SECONDS_COLUMNS))).withColumns(
        shares
    )


def is_low_activity() -> Column:
    """Flag shifts with a low work or high break share. Shifts with a zero counter are excluded as mismeasured."""
    breaches_threshold = (col("work_pct") < LEAST_WORK_PCT) | (
        col("break_pct") > MOST_BREAK_PCT
    )
    return breaches_threshold & (least(*SECONDS_COLUMNS, *SHARE_COLUMNS) > 0)


def filter_date_range(
    df: DataFrame, timestamp_column: str, date_range: DateRange | None
) -> DataFrame:
    """Filter `timestamp_column` to `date_range`, allowing predicate pushdown. Return all rows if the range is None."""
    if date_range is None:
        return df
    start, end = (start_of_day(lit(day)) for day in date_range)
    return df.filter((col(timestamp_column) >= start) & (col(timestamp_column) < end))


def read_activity(sources: Sources, date_range: DateRange | None = None) -> DataFrame:
    """Build the ACTIVITY rows from the raw tables, optionally limited to `date_range`."""
    assignments = filter_date_range(
        sources.read("watch_assignments"), "assign_time", date_range
    )
    counters = aggregate_daily_counters(
        correct_readings(
            filter_date_range(sources.read("watch_readings"), "start_date", date_range)
        )
    )
    salt = Salt(
        "fingerprint",
        HotKeys(
            _with_date(assignments, "assign_time"), EMPLOYEE_DAY_KEY, ["employee_id"]
        ),
    )
    activity = with_activity(deduplicate_assignments(assignments), counters, salt)
    enriched = lookup(activity, sources.read("employees"), "employee_id", salt=salt)
    return conform_to_schema(
        enriched.withColumn("has_smartwatch", expr("int(has_smartwatch IS TRUE)")),
        ACTIVITY.schema,
    )


def refresh_activity(sources: Sources, target: Folder) -> None:
    ACTIVITY.replace(target, read_activity(sources))


def assign_row_ids(assignments: DataFrame) -> DataFrame:
    """Give distinct assignments a consecutive, zero-based `row_id` for pagination, latest date first."""
    keys = ["dt", "employee_id", "assign_time"]
    # The fingerprint breaks ties deterministically and lets large groups of tied rows spread across tasks.
    sort_order = [
        desc_nulls_last("dt"),
        asc_nulls_last("employee_id"),
        asc_nulls_last("assign_time"),
        "fingerprint",
    ]
    numbered = number_rows(
        deduplicate_assignments(assignments).select(*keys, "fingerprint"),
        "row_id",
        sort_order,
        start=0,
    )
    return numbered.select("row_id", *keys)


def audit_readings(readings: DataFrame, assignments: DataFrame) -> DataFrame:
    """Count readings by day and outcome: used by the activity table, or the first applicable rejection reason."""
    is_known_type = col("activity_type").isin(
        [activity_type for activity_type, _ in _COUNTERS.values()]
    )
    rejection_reason = (
        when(isnull("employee_id"), "no_employee")
        .when(isnull("start_date"), "no_date")
        .when(isnull("activity_type") | ~is_known_type, "other_type")
        .when(parse_clock_seconds(col("activity_time")).isNull(), "unreadable")
    )
    daily_counts = (
        _with_date(readings, "start_date")
        .groupBy(*EMPLOYEE_DAY_KEY, rejection_reason.alias("fault"))
        .count()
    )
    assignment_days = (
        _with_date(assignments, "assign_time")
        .select(*EMPLOYEE_DAY_KEY)
        .distinct()
        .withColumn("fate", lit("kept"))
    )
    outcome = coalesce("fault", "fate", lit("no_handout")).alias("outcome")
    return (
        lookup(daily_counts, assignment_days, EMPLOYEE_DAY_KEY)
        .groupBy("dt", outcome)
        .agg(F.sum("count").alias("readings"))
    )


def _with_date(df: DataFrame, timestamp_column: str) -> DataFrame:
    return df.withColumn("dt", col(timestamp_column).cast("date"))
