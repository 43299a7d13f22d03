"""Test the gate and watch reports against hand-calculated results."""

from datetime import date, datetime

import pytest

from sitetally.plans.gates import presence, shifts
from sitetally.plans.gates import queries as gates
from sitetally.plans.gates import reports as gate_reports
from sitetally.plans.watches import activity, manual, reports
from sitetally.sources.raw import Sources
from sitetally.sources.schemas import SCHEMAS
from tests.support import create_df, collect_sorted_rows, sheet, write_sources

RUN_DATE = date(2026, 1, 15)
YESTERDAY = date(2026, 1, 14)
ENTRY, EXIT, ALARM = 1, 2, 3


def march_datetime(day: int, hour: int) -> datetime:
    return datetime(2025, 3, day, hour)


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory) -> Sources:
    """Create gate source tables in which Ann has two badges and only the second has a job title."""
    events = [
        (1, march_datetime(3, 8), 10, ENTRY),
        (1, march_datetime(3, 8), 10, ENTRY),
        (2, march_datetime(3, 17), 11, EXIT),
        (3, march_datetime(4, 22), 10, ENTRY),
        (4, march_datetime(5, 6), 10, EXIT),
        (5, march_datetime(6, 9), 11, EXIT),
        (6, march_datetime(6, 9), 10, ALARM),
        (7, None, 10, ENTRY),
        (8, datetime(2024, 3, 1), 10, ENTRY),
        (9, march_datetime(6, 9), 99, ENTRY),
        (10, march_datetime(6, 9), 12, ENTRY),
    ]
    keyword_rules = [
        ("company", "own", "acme"),
        ("company", "outstaff", "temp"),
        ("staff", "Worker", "weld"),
    ]
    path = write_sources(
        tmp_path_factory.mktemp("gates"),
        ref_entries=[
            (ENTRY, "transaction_type", "Normal entry by key"),
            (EXIT, "transaction_type", "Normal exit by key"),
            (4, "system", "home"),
            (5, "territory_type", "Perimeter"),
            (6, "territory", "Main gate", 5),
        ],
        label_rules=[
            {
                "rule_rank": rank,
                "rule_set": rule_set,
                "label": label,
                "keywords": [keyword],
            }
            for rank, (rule_set, label, keyword) in enumerate(keyword_rules)
        ],
        org_units=[(1, 1, "Staff"), (2, 1, "North"), (3, 2, "Acme")],
        badge_holders=[
            (10, "Oak", "Ann", "B", 2),
            (11, "Oak", "Ann", "B", 3, "Welder"),
            (12, "Elm", "Bo", "C", None),
        ],
        gate_events=[
            (event_id, ts, 180, badge_id, event_type, 4, 6, march_datetime(9, 0))
            for event_id, ts, badge_id, event_type in events
        ],
    )
    return Sources(spark, path)


def test_pairs_match_across_badges_and_fill_missing_attributes(spark, sources):
    pairs_df = gates.entry_exit_pairs(spark, sources.path)
    assert collect_sorted_rows(
        pairs_df, "first_event_id", "exit_event_id", "position_name", "path"
    ) == [
        (1, 2, "Welder", "North"),
        (3, 4, None, "North"),
        (5, 5, "Welder", "North / Acme"),
    ]


def test_timesheet_counts_overnight_shift_on_both_days(spark, sources):
    assert collect_sorted_rows(gates.monthly_timesheet(spark, sources.path)) == [
        ("Oak Ann B", date(2025, 3, 1), 3, 9 * 3600, 8 * 3600, 1, 0)
    ]


def test_every_gate_event_has_one_outcome(spark, sources):
    assert dict(
        collect_sorted_rows(
            gates.gate_event_drop_audit(spark, sources.path), "outcome", "event_rows"
        )
    ) == {
        "kept": 5,
        "repeat": 1,
        "not_a_pass": 1,
        "no_time": 1,
        "outside_year": 1,
        "unknown_person": 1,
        "no_path": 1,
    }


@pytest.fixture(scope="module")
def shift_days(spark):
    rows = [
        (
            "Ann",
            "North / ACME / Yard / Уволенные",
            "Arc welder",
            march_datetime(3, 8),
            march_datetime(3, 17),
        ),
        ("Bo", "North / Temp Ltd", None, march_datetime(3, 8), march_datetime(3, 17)),
        ("Cy", "East", None, None, march_datetime(3, 17)),
        ("Cy", "East / Other", None, march_datetime(3, 2), None),
    ]
    columns = ("full_name", "path", "position_name", "entry_time", "exit_time")
    defaults = {"shift": "Morning", "shift_date": date(2025, 3, 3)}
    return create_df(
        spark,
        [defaults | dict(zip(columns, row)) for row in rows],
        shifts.SHIFT_DAYS.schema,
    )


def test_report_rows_split_path_and_show_times_three_hours_earlier(shift_days, sources):
    report_df = gate_reports.shift_report_rows(
        shift_days.filter("exit_time IS NOT NULL AND full_name != 'Bo'"), sources
    )
    assert collect_sorted_rows(
        report_df,
        "site",
        "company",
        "section",
        "dismissed",
        "group_type",
        "entry_status",
        "day_text",
    ) == [
        ("East", "", "", False, "Субподряд", "Не прошли проверку", "03.03.25"),
        (
            "North",
            " ACME ",
            " Yard // Уволенные",
            True,
            "Собственные силы",
            "Есть вход",
            "03.03.25",
        ),
    ]
    assert collect_sorted_rows(report_df, "staff_group", "pass_text")[-1] == (
        "Worker",
        "2025-03-03 05:00:00 / 2025-03-03 14:00:00",
    )


def test_sites_are_ranked_by_headcount_and_by_failed_checks(shift_days, sources):
    attendance_df = gate_reports.attendance_by_site(
        gate_reports.with_employers(shift_days, sources)
    )
    assert collect_sorted_rows(attendance_df.drop("shift")) == [
        ("East", "Субподряд", 1, 2, 2, 1),
        ("North", "Аутстаферы", 1, 0, 1, 2),
        ("North", "Собственные силы", 1, 0, 1, 2),
    ]


def test_shift_days_text_export_replaces_nulls_with_placeholders(shift_days):
    export_df = gate_reports.shift_days_as_text(shift_days.filter("full_name = 'Cy'"))
    assert collect_sorted_rows(
        export_df, "date_text", "entry_text", "exit_text", "average_hour"
    ) == [
        ("2025-03-03", "-", "2025-03-03 17:00:00", "None"),
        ("2025-03-03", "2025-03-03 02:00:00", "-", "None"),
    ]


def test_explorer_classifies_agency_staff_by_outstaff_flag(spark, sources):
    people = [("North / Acme", "Да"), ("North / Temp Ltd", "Нет"), (None, "Да")]
    presence_df = create_df(
        spark,
        [{"path": path, "outstaff": outstaff} for path, outstaff in people],
        presence.PRESENCE.schema,
    )
    assert collect_sorted_rows(
        gate_reports.build_explorer_rows(presence_df, sources), "company", "group_type"
    ) == [
        ("", "Аутстаферы"),
        ("Acme", "Собственные силы"),
        ("Temp Ltd", "Субподряд"),
    ]


def test_manual_counts_are_truncated_and_fan_out_on_duplicate_join_keys(spark):
    demand_rows = [
        ["Needed", "Date", "Project", "Division"],
        ["7.9", " 2026-01-14 ", "North", "Acme"],
        ["n/a", "2026-01-13 00:00:00", "North", "Acme"],
        ["1", "2026-01-15", "North", "Acme"],
        ["1", "14.01.2026", "North", "Acme"],
    ]
    stock_rows = [
        ["Date", "Project", "Devices"],
        ["2026-01-14", "North", "50"],
        ["2026-01-14", "North", "-2.5"],
    ]
    cells = sheet("a", "DailyTable2", dict(enumerate(demand_rows))) + sheet(
        "b", "DailyTable1", dict(enumerate(stock_rows))
    )
    manual_daily_df = manual.build_manual_daily(
        create_df(spark, cells, SCHEMAS["sheet_cells"]), RUN_DATE
    )
    assert collect_sorted_rows(manual_daily_df, "dt", "needed", "devices", "lost") == [
        (date(2026, 1, 13), 0, 0, 0),
        (YESTERDAY, 7, -2, 0),
        (YESTERDAY, 7, 50, 0),
    ]


@pytest.fixture(scope="module")
def handouts(spark):
    """Create watch assignments: Ann has two yesterday, Bo's recorded no movement, and Cy's is a year old."""
    rows = [
        (datetime(2026, 1, 14, 7), 1, "Oak  Ann B", "Acme", 1, None, (61, 9, 30)),
        (datetime(2026, 1, 14, 9), 1, "Oak  Ann B", "Acme", 1, None, (60, 25, 15)),
        (datetime(2026, 1, 14, 7), 2, "Elm Bo", "Acme", 0, None, (90, 0, 10)),
        (
            datetime(2026, 1, 14, 7),
            3,
            None,
            "Bolt",
            1,
            datetime(2026, 1, 20),
            (50, 36, 14),
        ),
        (datetime(2025, 1, 14, 7), 4, "Fir Cy", "Bolt", 1, None, (80, 10, 10)),
    ]
    columns = (
        "assign_time",
        "employee_id",
        "full_name",
        "division",
        "has_smartwatch",
        "return_time",
    )
    records = [
        dict(zip(columns, row))
        | {"project": "North", "dt": row[0].date()}
        | dict(zip(activity.SHARE_COLUMNS, shares))
        | dict(zip(activity.SECONDS_COLUMNS, (share * 360 for share in shares)))
        for *row, shares in rows
    ]
    return create_df(spark, records, activity.ACTIVITY.schema)


@pytest.fixture(scope="module")
def watch_base(spark, handouts):
    manual_counts = [
        (YESTERDAY, "North", org, 5, 20, 3, 2, 1) for org in ("Acme", "Idle")
    ]
    manual_counts += [
        (date(2026, 1, 2), "North", "Acme", 5, 1, 0, 2, 0),
        (YESTERDAY, "South", "Acme", 5, 9, 0, 0, 0),
    ]
    return reports.build_report_base(
        handouts, create_df(spark, manual_counts, manual.MANUAL_DAILY.schema)
    )


def test_device_balance_uses_max_counts_but_sums_missing_bumpers(watch_base):
    assert collect_sorted_rows(reports.device_balance(watch_base, RUN_DATE)) == [
        ("North", 20, 3, 6, 2, 1, 4, 0, 20 - 3 - 2 - 1 - 4),
        ("South", 9, 0, 0, 0, 0, 0, 0, 9),
    ]


def test_attendance_excludes_inactive_companies_and_adds_total_row(watch_base):
    attendance_df = reports.attendance_by_org(watch_base, RUN_DATE)
    assert collect_sorted_rows(attendance_df) == [
        ("North", "Acme", False, 3, 2, -1, 2, 2),
        ("North", "Bolt", False, 1, 1, 0, 1, 1),
        ("North", "TOTAL:", True, 4, 3, -1, 3, 3),
    ]


def test_daily_usable_and_issued_watch_counts_for_current_month(watch_base):
    assert collect_sorted_rows(reports.plan_fact_daily(watch_base, RUN_DATE)) == [
        ("North", date(2026, 1, 2), -1, 0),
        ("North", YESTERDAY, 17, 4),
        ("South", YESTERDAY, 9, 0),
    ]


def test_unreturned_watch_list_is_deduplicated_by_person(handouts):
    unreturned_df = reports.unreturned(handouts, RUN_DATE)
    assert collect_sorted_rows(unreturned_df, "list_position", "full_name") == [
        (1, "Elm Bo"),
        (2, "Oak  Ann B"),
    ]


def test_low_activity_rows_with_null_names_are_counted_but_not_listed(handouts):
    assert collect_sorted_rows(reports.low_activity_counts(handouts, RUN_DATE)) == [
        ("North", YESTERDAY, 2)
    ]
    low_activity_df = reports.low_activity_list(handouts, RUN_DATE)
    assert collect_sorted_rows(
        low_activity_df,
        "name_text",
        "profession_text",
        "break_time",
        "work_time",
        "sum_pct",
    ) == [("Oak Ann\nB", "", "06:06:00", "03:00:00", 100)]


def test_every_watch_reading_has_one_outcome(spark):
    assign_time = datetime(2026, 1, 14, 7)
    cases = [
        (1, "Work", "01:00:00"),
        (2, "Work", "01:00:00"),
        (1, "work", ""),
        (1, "Work", "07:61:00"),
        (None, "", ""),
    ]
    readings_df = create_df(
        spark,
        [(employee_id, assign_time, *rest) for employee_id, *rest in cases],
        SCHEMAS["watch_readings"],
    )
    assignments_df = create_df(
        spark,
        [{"employee_id": 1, "assign_time": assign_time}],
        SCHEMAS["watch_assignments"],
    )
    assert collect_sorted_rows(
        activity.audit_readings(readings_df, assignments_df)
    ) == [
        (YESTERDAY, outcome, 1)
        for outcome in ("kept", "no_employee", "no_handout", "other_type", "unreadable")
    ]
