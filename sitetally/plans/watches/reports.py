"""The seven datasets of the daily watch report.

Each dataset covers all sites, identified by the `project` column. `run_date` is the date the
report is generated; the reporting day ("yesterday") is the day before it.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    grouping,
    isnotnull,
    lit,
    zeroifnull,
)

from sitetally.functions.numbers import sum_columns, whole_quotient
from sitetally.functions.text import two_words_a_line
from sitetally.functions.times import hours_minutes_seconds
from sitetally.operators.joins import union_by_name
from sitetally.operators.ordering import number_rows
from sitetally.plans.watches.activity import ACTIVITY, DateRange, is_low_activity
from sitetally.plans.watches.manual import MANUAL_DAILY
from sitetally.sinks.folders import Folder
from sitetally.sinks.reports import publish_report

TOTAL_LABEL = "TOTAL:"


def yesterday_range(run_date: date) -> DateRange:
    return run_date - timedelta(days=1), run_date


def current_month_range(run_date: date) -> DateRange:
    return run_date.replace(day=1), run_date


def two_month_range(run_date: date) -> DateRange:
    """Return the range covering the previous and current months, the longest lookback of any dataset."""
    return (run_date.replace(day=1) - timedelta(days=1)).replace(day=1), run_date


def build_report_base(activity_df: DataFrame, manual_df: DataFrame) -> DataFrame:
    """Union the activity and manual count tables by name, filling missing columns with nulls."""
    leading_exprs = [
        "'activity_assign' AS source_table",
        "dt",
        "project",
        "division AS org",
    ]
    combined_df = union_by_name(
        activity_df.selectExpr(
            *leading_exprs, "* EXCEPT (dt, project, division, total_pct)"
        ),
        manual_df.withColumn("source_table", lit("manual_daily")),
    )
    return combined_df.withColumn(
        "not_returned",
        expr("int(source_table = 'activity_assign' AND return_time IS NULL)"),
    )


def device_balance(base_df: DataFrame, run_date: date) -> DataFrame:
    """Return yesterday's device counts by status for each site.

    `absent` counts watches that were expected to be worn but not issued; `unclaimed` is the remainder.
    """
    counts_df = (
        _filter_yesterday(base_df, run_date)
        .groupBy("project")
        .agg(
            F.max("devices").alias("devices"),
            F.sum("not_returned").alias("not_returned"),
            F.sum("no_bumper").alias("no_bumper"),
            F.max("damaged").alias("damaged"),
            F.max("lost").alias("lost"),
            count("assign_time").alias("issued"),
            greatest(F.sum("has_smartwatch") - count("assign_time"), lit(0)).alias(
                "absent"
            ),
        )
    )
    return counts_df.fillna(0).selectExpr(
        "*", "devices - not_returned - damaged - lost - issued - absent AS unclaimed"
    )


def unreturned(assignments_df: DataFrame, run_date: date) -> DataFrame:
    """List employees who have not returned a watch issued yesterday, numbered within each site."""
    unreturned_df = _filter_yesterday(assignments_df, run_date).filter(
        "return_time IS NULL"
    )
    employees_df = unreturned_df.selectExpr(
        "project", "full_name", "manager", "division AS org"
    )
    sort_keys = [asc_nulls_last(name) for name in ("full_name", "manager", "org")]
    numbered_df = number_rows(
        employees_df.distinct(), "list_position", sort_keys, within=["project"]
    )
    return numbered_df.selectExpr(
        "project", "int(list_position) AS list_position", "full_name", "manager", "org"
    )


def attendance_by_org(base_df: DataFrame, run_date: date) -> DataFrame:
    """Compare yesterday's issued and expected watch counts per company, with a total row per site."""
    org_counts_df = (
        _filter_yesterday(base_df, run_date)
        .filter("org IS NOT NULL")
        .groupBy("project", "org")
        .agg(
            count("assign_time").alias("issued"),
            zeroifnull(F.sum("has_smartwatch")).alias("expected"),
            count_distinct("assign_time").alias("issued_times"),
            count_distinct("employee_id").alias("issued_people"),
        )
        .filter("issued != 0 OR expected != 0")
        .withColumn("missing", expr("expected - issued"))
    )
    agg_exprs = sum_columns(
        "issued", "expected", "missing", "issued_times", "issued_people"
    )
    return (
        org_counts_df.groupingSets([["project", "org"], ["project"]], "project", "org")
        .agg((grouping("org") == 1).alias("is_total"), *agg_exprs)
        .fillna({"org": TOTAL_LABEL})
    )


def plan_fact_daily(base_df: DataFrame, run_date: date) -> DataFrame:
    """Compare usable and issued watch counts per site and day of the current month."""
    return (
        _filter_current_month(base_df, run_date)
        .groupBy("project", "dt")
        .agg(
            expr("coalesce(max(devices - damaged - lost), 0) AS usable"),
            count("assign_time").alias("issued"),
        )
    )


def work_share_trend(activity_df: DataFrame, run_date: date) -> DataFrame:
    """Compare each company's average work percentage per day of this month with its previous month's average.

    Both are averaged over person-days, so an employee with two watches on one day is not double-counted.
    """
    # Repeating fractions such as 1/3 are stored to 24 decimal places. Rounding their sum to 14 removes
    # the accumulated error, so a mean of exactly x.5 is correctly rounded as a tie.
    share = F.sum("work_pct").cast("decimal(14,0)") / count("*").cast("decimal(23,0)")
    mean_share = whole_quotient(F.sum("share").cast("decimal(27,14)"), count("*")).cast(
        "int"
    )
    person_days_df = (
        _filter_date_range(activity_df, *two_month_range(run_date))
        .filter("work_pct > 0 AND division IS NOT NULL AND employee_id IS NOT NULL")
        .groupBy("project", col("division").alias("org"), "dt", "employee_id")
        .agg(share.cast("decimal(27,24)").alias("share"))
    )
    is_current_month = col("dt") >= run_date.replace(day=1)
    current_df = (
        person_days_df.filter(is_current_month)
        .groupBy("project", "org", "dt")
        .agg(mean_share.alias("current_pct"))
    )
    previous_df = (
        person_days_df.filter(~is_current_month)
        .groupBy("project", "org")
        .agg(mean_share.alias("previous_pct"))
    )
    return current_df.join(previous_df, ["project", "org"], "left").fillna(
        {"previous_pct": 0}
    )


def low_activity_counts(activity_df: DataFrame, run_date: date) -> DataFrame:
    """Count low-activity shifts per site and day of the current month."""
    low_activity_df = _filter_current_month(activity_df, run_date).filter(
        is_low_activity()
    )
    return low_activity_df.groupBy("project", "dt").agg(count("*").alias("low_count"))


def low_activity_list(activity_df: DataFrame, run_date: date) -> DataFrame:
    """List employees with low activity yesterday, formatted for printing."""
    low_activity_df = _filter_yesterday(activity_df, run_date).filter(
        is_low_activity() & isnotnull("full_name")
    )
    return low_activity_df.select(
        "project",
        "dt",
        two_words_a_line("full_name").alias("name_text"),
        col("division").alias("org"),
        "manager",
        two_words_a_line("profession").alias("profession_text"),
        "shift",
        *(
            hours_minutes_seconds(col(f"{kind}_s")).alias(f"{kind}_time")
            for kind in ("work", "move", "break")
        ),
        "work_pct",
        "move_pct",
        "break_pct",
        expr("work_pct + move_pct + break_pct AS sum_pct"),
    )


def write_site_reports(target: Folder, run_date: date) -> Folder:
    """Rebuild the `run_date` reports from the two stored tables, partitioned by site, and return their folder."""
    months = [
        str(start_date)
        for start_date, _ in (two_month_range(run_date), current_month_range(run_date))
    ]
    activity_df = ACTIVITY.read(target, months)
    base_df = build_report_base(activity_df, MANUAL_DAILY.read(target, months))
    datasets = {
        "balance": device_balance(base_df, run_date),
        "unreturned_watches": unreturned(activity_df, run_date),
        "watch_attendance_by_org": attendance_by_org(base_df, run_date),
        "watch_plan_fact_daily": plan_fact_daily(base_df, run_date),
        "work_share_trend": work_share_trend(activity_df, run_date),
        "low_activity_daily_count": low_activity_counts(activity_df, run_date),
        "low_activity_list": low_activity_list(activity_df, run_date),
    }
    folder = target / "reports" / "watches" / run_date.isoformat()
    publish_report(
        folder,
        datasets,
        ("list_position", "is_total", "org", "dt", "name_text"),
        split_by="project",
    )
    return folder


def _filter_date_range(df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    return df.filter(
        isnotnull("project") & (col("dt") >= start_date) & (col("dt") < end_date)
    )


def _filter_yesterday(df: DataFrame, run_date: date) -> DataFrame:
    return _filter_date_range(df, *yesterday_range(run_date))


def _filter_current_month(df: DataFrame, run_date: date) -> DataFrame:
    return _filter_date_range(df, *current_month_range(run_date))
