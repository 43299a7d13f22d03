"""Tests for business rules on small inputs with hand-calculated results."""

from datetime import date, datetime

from sitetally.operators import sheets
from sitetally.operators.rules import build_keyword_rule_set
from sitetally.operators.sheets import Layout, number, text
from sitetally.plans.gates import analysis, presence, shifts, staff
from sitetally.plans.procurement import mart
from sitetally.plans.procurement.loads import BUDGET, DELIVERIES, ORDERS
from sitetally.plans.watches import activity
from sitetally.plans.watches.reports import work_share_trend
from sitetally.sources.raw import Sources
from sitetally.sources.schemas import SCHEMAS
from tests.support import create_df, collect_sorted_rows, sheet, write_sources

STAYS_SCHEMA = (
    "first_event_id bigint, entry_time timestamp_ntz, exit_time timestamp_ntz, "
    "full_name string, outstaff string, position_name string, path string"
)


def march_datetime(day: int, hour: int, minute: int = 0) -> datetime:
    return datetime(2025, 3, day, hour, minute)


def test_build_mart_for_single_order(spark):
    def create_lines_df(load, *rows: tuple):
        columns = ("nomenclature", "month_name", "cost", mart.PLAN_FLAG_COLUMN)
        common_fields = {
            "contractor_name": "Acme",
            "site_name": "North",
            "reserve_document": "IO-1",
        }
        return create_df(
            spark,
            [common_fields | dict(zip(columns, row)) for row in rows],
            load.table.schema,
        )

    input_dfs = (
        create_lines_df(BUDGET, (None, "Январь", 1000)),
        create_lines_df(ORDERS, ("pipe", "Июль", 500, ""), ("pipe", "Март", 40, "Да")),
        create_lines_df(
            DELIVERIES,
            ("pipe", "Февраль", 10),
            ("pipe", "Март", 20),
            ("bolt", "Август", 3),
        ),
    )
    assert collect_sorted_rows(
        mart.build_mart(*input_dfs, once=True).filter("p_c > 0"), "total_cost"
    ) == [(33,), (33,)]
    mart_df = mart.build_mart(*input_dfs)
    assert collect_sorted_rows(
        mart_df,
        "month_number",
        mart.PLAN_FLAG_COLUMN,
        "e_c",
        "p_c",
        "f_c",
        "f_c_2",
        "total_cost",
        "f_c_1_5",
    ) == [
        (1, None, 1000, 0, 0, 0, 0, 0),
        # Each pipe delivery is counted under both plan flags of its order lines, and again as an early delivery.
        (2, None, 0, 0, 0, 0, 0, 10),
        (2, "Да", 0, 0, 10, 0, 0, 0),
        (2, "Нет", 0, 0, 10, 10, 0, 0),
        (3, None, 0, 0, 0, 0, 0, 20),
        # One pipe delivery precedes March and two precede July; the order's total delivered cost is 33.
        (3, "Да", 0, 40, 20, 0, 33, 0),
        (3, "Нет", 0, 0, 20, 20, 0, 0),
        (7, "Нет", 0, 500, 0, 0, 66, 0),
        (8, None, 0, 0, 3, 0, 0, 0),
    ]


def test_classify_uses_first_matching_keyword_rule_by_rank(spark):
    rules_df = create_df(
        spark,
        [(2, "Line", ["foreman"]), (1, "Senior", ["senior", "c++"])],
        "rule_rank int, label string, keywords array<string>",
    )
    titles_df = create_df(
        spark, [("Senior Foreman",), ("FOREMAN",), ("cc",), (None,)], "title string"
    )
    classified_df = build_keyword_rule_set(rules_df, "title").classify(
        titles_df, "group"
    )
    assert dict(collect_sorted_rows(classified_df)) == {
        "Senior Foreman": "Senior",
        "FOREMAN": "Line",
        "cc": None,
        None: None,
    }


def test_regex_and_keyword_rules_are_prioritized_by_rank(spark, tmp_path):
    rules = [
        {
            "rule_rank": 1,
            "label": "Chief",
            "pattern": r"^гл(авный|\.) ?(инженер|механик)",
            "keywords": ["director"],
        },
        {"rule_rank": 2, "label": "Engineer", "keywords": ["инженер"], "pattern": ""},
        {"rule_rank": 3, "label": "Worker", "pattern": r"\d разряда$"},
    ]
    sources = Sources(
        spark,
        write_sources(
            tmp_path, label_rules=[rule | {"rule_set": "staff"} for rule in rules]
        ),
    )
    expected = {
        "Гл.механик": "Chief",
        "ГЛАВНЫЙ инженер": "Chief",
        "Art Director": "Chief",
        "Маляр 5 разряда": "Worker",
    }
    expected |= {
        "Инженер 1 разряда": "Engineer",
        "Зам. гл. механика": None,
        "": None,
        None: None,
    }
    classified_df = staff.with_staff_groups(
        create_df(spark, zip(expected), "position_name string"), sources
    )
    assert dict(
        collect_sorted_rows(classified_df, "position_name", "staff_group")
    ) == expected and classified_df.count() == len(expected)


def test_sheet_with_moved_duplicate_and_missing_headers(spark):
    layout = Layout(
        "s",
        header_row=1,
        stamp=(0, 0),
        fields=(text("code", 0), number("second", "Sum", 2)),
    )
    valid_cells = sheet(
        "good",
        "s",
        {
            0: ["May"],
            1: {1: "Sum", 3: "Sum"},
            2: ["007", "1", "x", " 2.5 "],
            3: [None],
            5: {3: "n/a"},
        },
    )
    renamed_cells = sheet("renamed", "s", {1: ["", "Sum", "sum"], 2: ["1", "2", "x"]})
    cells_df = create_df(spark, valid_cells + renamed_cells, SCHEMAS["sheet_cells"])
    headers_df = sheets.inspect_sheet_headers(cells_df, [layout])

    assert collect_sorted_rows(sheets.read_sheet(cells_df, layout)) == [
        ("good", 2, "007", 2.5, "May"),
        ("good", 5, None, None, "May"),
    ]
    findings = collect_sorted_rows(
        headers_df, "workbook", "missing_headers", "stamp_missing"
    )
    assert findings == [("good", "", False), ("renamed", "Sum", True)]
    assert collect_sorted_rows(
        sheets.find_unparseable_numbers(cells_df, [layout], headers_df)
    ) == [("good", "s", 5, 3, "second", "n/a")]
    header_names = collect_sorted_rows(
        sheets.normalize_header_names(cells_df, [layout]).filter("workbook = 'good'"),
        "col_no",
        "header_name",
    )
    assert header_names == list(enumerate(["Unnamed: 0", "Sum", "Unnamed: 2", "Sum.1"]))


def test_evening_shift_ends_next_morning(spark):
    gate_events = [
        (march_datetime(1, 17), "in"),
        (march_datetime(1, 20), "in"),
        (march_datetime(2, 9), "out"),
        (march_datetime(2, 16), "in"),
        (march_datetime(2, 12), "out"),
        (march_datetime(3, 10), "out"),
    ]
    attributes_schema = "full_name string, outstaff string, position_name string, function_name string, path string"
    unnamed_person_df = create_df(spark, [(1,)], f"person_id int, {attributes_schema}")
    events_df = create_df(
        spark, gate_events, "moment timestamp_ntz, direction string"
    ).selectExpr("*", "1 AS person_id")
    shift_days_df = shifts.shift_days(events_df, unnamed_person_df)
    # The mean of 13 and 20 hours is 16.5, which rounds half to even.
    assert collect_sorted_rows(
        shift_days_df,
        "shift_date",
        "shift",
        "full_name",
        "error",
        "duration",
        "day_flag",
        "average_hour",
    ) == [
        (date(2025, 3, 1), "Evening", "Unknown", None, "13:00", "Not yesterday", 16),
        (date(2025, 3, 2), "Morning", "Unknown", None, "20:00", "Yesterday", 16),
        (
            date(2025, 3, 3),
            "Morning",
            "Unknown",
            "No entry",
            "нет данных",
            "Not yesterday",
            16,
        ),
    ]


def test_stay_is_split_at_first_midnight_only(spark):
    stays = [
        (1, march_datetime(1, 18), march_datetime(3, 2)),
        (2, march_datetime(4, 22), march_datetime(5, 0)),
        (3, None, march_datetime(2, 8)),
    ]
    presence_df = presence.build_presence(
        create_df(spark, stays, STAYS_SCHEMA), run_date=date(2025, 3, 3)
    )
    assert collect_sorted_rows(
        presence_df,
        "first_event_id",
        "piece",
        "work_date",
        "shift",
        "duration",
        "day_flag",
        "average_hour",
    ) == [
        (1, 1, date(2025, 3, 1), "Дневная", "06:00", "Not yesterday", 8.5),
        (1, 2, date(2025, 3, 2), "Ночная", "02:00", "Yesterday", 8.5),
        (2, 1, date(2025, 3, 4), "Ночная", "02:00", "Not yesterday", 8.5),
        (2, 2, date(2025, 3, 5), "Ночная", "00:00", "Not yesterday", 8.5),
        (3, 1, date(2025, 3, 2), "Ночная", None, "Not yesterday", 8.5),
    ]


def test_hourly_occupancy_is_start_inclusive_and_end_exclusive(spark):
    stays = [
        (1, march_datetime(9, 1), march_datetime(9, 3)),
        (2, march_datetime(9, 1, 1), march_datetime(9, 2, 1)),
        (3, march_datetime(9, 5, 1), march_datetime(9, 6)),
        (4, march_datetime(1, 0), march_datetime(2, 0, 1)),
    ]
    assert collect_sorted_rows(
        analysis.hourly_occupancy(create_df(spark, stays, STAYS_SCHEMA))
    ) == [
        ("Unknown", march_datetime(9, 1), 1),
        ("Unknown", march_datetime(9, 2), 2),
    ]


def test_counters_are_corrected_before_taking_daily_max(spark):
    raw_readings = [
        ("Break", "06:00:00"),
        ("Break", "06:10:00"),
        ("Work", "08:03:00"),
        ("Movements", "02:00:00"),
        ("Movements", "25:00:00"),
    ]
    readings_df = create_df(
        spark,
        [(1, march_datetime(1, 7), *reading) for reading in raw_readings],
        SCHEMAS["watch_readings"],
    )
    assignments_df = activity.deduplicate_assignments(
        create_df(
            spark,
            [
                {"employee_id": 1, "assign_time": march_datetime(day, 6)}
                for day in (1, 2)
            ],
            SCHEMAS["watch_assignments"],
        )
    )
    activity_df = activity.with_activity(
        assignments_df,
        activity.aggregate_daily_counters(activity.correct_readings(readings_df)),
    )
    # 37.5% rounds up and 12.5% rounds down.
    assert collect_sorted_rows(activity_df, *activity.SHARE_COLUMNS, "total_pct") == [
        (0, 0, 0, 0),
        (38, 12, 50, 100),
    ]
    assert collect_sorted_rows(activity_df, *activity.SECONDS_COLUMNS) == [
        (0, 0, 0),
        (21600, 7200, 28800),
    ]


def test_mean_of_repeating_decimals_rounds_half_to_even(spark):
    def build_month_rows(day: date, last_share: int) -> list[tuple]:
        shares_by_employee = {
            1: [10, 10, 11],
            2: [10, 10, 11],
            3: [10, 10, 11],
            4: [last_share],
        }
        return [
            ("P", "a", day, employee_id, share)
            for employee_id, shares in shares_by_employee.items()
            for share in shares
        ]

    rows = (
        build_month_rows(date(2026, 1, 2), last_share=15)
        + build_month_rows(date(2025, 12, 31), last_share=11)
        + build_month_rows(date(2025, 1, 2), last_share=99)
    )
    work_shares_df = create_df(
        spark,
        rows,
        "project string, division string, dt date, employee_id int, work_pct int",
    )
    assert collect_sorted_rows(work_share_trend(work_shares_df, date(2026, 1, 15))) == [
        ("P", "a", date(2026, 1, 2), 12, 10)
    ]
