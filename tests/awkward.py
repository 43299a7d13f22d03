"""Small synthetic raw tables with a high density of edge cases.

Each column is sampled from a few values, so that nulls, ties, duplicate keys and the boundary
values of every rule frequently occur together.
"""

import random
from datetime import date, datetime, time

from sitetally.operators.sheets import Layout
from sitetally.plans.fleet.layouts import LAYOUTS
from sitetally.plans.watches.manual import DEVICE_SHEET, NEED_SHEET
from tests.support import sheet

ENTRY = 50
EXIT = 51
HOME = 55
ABROAD = 56
PERIMETER_GATE = 62

REF_ENTRIES = [
    (1, "contractor", "Acme", None),
    (2, "contractor", "acme", None),
    (3, "contractor", None, None),
    (5, "site", "North", None),
    (6, "site", "South", None),
    (7, "site", "North", None),
    (10, "object", "Block", None),
    (11, "object", "", None),
    (12, "object", "Annex", None),
    (20, "measure", "kg", None),
    (21, "measure", None, None),
    (25, "period", "2025 г.", None),
    (26, "period", "2025", None),
    (27, "period", "2024 г. г.", None),
    (31, "month", "Январь", None),
    (32, "month", "Февраль", None),
    (35, "month", "Май", None),
    (36, "month", "Июнь", None),
    (37, "month", "Июнь", None),
    (42, "month", "Декабрь", None),
    (43, "month", "Год", None),
    (ENTRY, "transaction_type", "Normal entry by key", None),
    (EXIT, "transaction_type", "Normal exit by key", None),
    (52, "transaction_type", "Normal entry by key", None),
    (53, "transaction_type", "Key refused", None),
    (HOME, "system", "home", None),
    (ABROAD, "system", "abroad", None),
    (60, "territory_type", "Perimeter", None),
    (PERIMETER_GATE, "territory", "Gate", 60),
    (63, "territory", "Hall", 999),
    (70, "staff_group", "Workers", None),
    (71, "staff_group", "", None),
    (72, "staff_group", "Clerks", None),
    (80, "profession", "senior welder", 70),
    (81, "profession", "senior welder", 72),
    (82, "profession", "welder", 71),
    (83, "profession", "Cook", 72),
    (84, "profession", "токарь", None),
    (85, "profession", "токарь", 72),
    *(
        (100 + n, "item_group", f"Group {'Яя😀Ｚa'[n % 5]} {n}", None)
        for n in range(14)
    ),
]

_LINE_RULES = [
    {
        "label": "1_g_1.1_North",
        "contractor": "Acme",
        "site": "North",
        "objects": ["Block", None],
        "object_null_ok": True,
    },
    {
        "label": "2_g_8.1_North",
        "contractor": "Acme",
        "site": "North",
        "objects": ["Block"],
    },
    {
        "label": "3_g_8.10_Any_more",
        "site": "South",
        "divisions": ["a", ""],
        "division_null_ok": True,
    },
    {
        "label": "4_g_2_Acme",
        "contractor": "Acme",
        "division_not": "a",
        "plan_types": ["Materials"],
    },
    {"label": "5_never", "plan_types": []},
    {"label": "6_short_x", "divisions": ["b"]},
]

_OTHER_RULES = [
    ("staff", "Seniors", ["senior", "  boss"]),
    ("staff", "Trades", ["weld", "токар", ".", None]),
    ("staff", "Void", None),
    ("company", "outstaff", ["hire"]),
    ("company", "other", ["mixed"]),
    ("company", "own", ["строй", "own"]),
    ("audience", "all", ["One", "Two"]),
    ("audience", "all", ["One"]),
    ("audience", "two", ["Two"]),
    ("audience", "nobody", None),
]

_ORG_UNITS = [
    (1, 1, "Staff"),
    (2, 2, "Visitors"),
    (3, 1, "North "),
    (4, 1, "A/b"),
    (5, 3, "СТРОЙ hire"),
    (6, 3, "Own"),
    (7, 6, "Уволенные"),
    (8, 4, None),
    (9, 2, "Guests"),
    (10, 11, "Loop"),
    (11, 10, "Loop"),
    (12, None, "Lost"),
    (13, 3, "mixed own"),
    *((unit, unit - 1, f"L{unit}") for unit in range(14, 21)),
]

_TIMES_OF_DAY = [
    time(0),
    time(2, 30),
    time(6, 29, 59),
    time(6, 30),
    time(9, 59, 59, 500_000),
    time(10),
    time(16, 59, 59),
    time(17),
    time(18, 30),
    time(18, 30, 0, 1),
    time(23, 59, 59),
]

_NUMBERS = [
    "0",
    "1",
    " 12 ",
    "-2.5",
    "2.999",
    "1.2E+02",
    "0.011",
    "7",
    "nan",
    "",
    "1 234,50",
    "-",
    None,
]
_WORDS = ["a", "a ", "b", "007", " ", None]

_CELL_TEXTS = {
    "dt": [
        "2026-01-14",
        " 2026-01-14 08:00:00",
        "2026-01-01",
        "2025-01-14",
        "2026-01-15",
        "2026-02-30",
        "x",
        None,
    ],
    "project": ["P", "P", "Q", "P ", None],
    "finished_text": [
        " 09.03.2025 02:30:00",
        "01.01.70 00:00",
        "2025-01-01T01:00:00+07:00",
        "31.11.25 10:00",
        "-",
        None,
    ],
}


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    draw = random.Random(seed)
    return {
        "ref_entries": REF_ENTRIES,
        "label_rules": _build_label_rules(),
        "org_units": _ORG_UNITS,
        "sheet_cells": _generate_cells(draw),
        **_generate_procurement_tables(draw),
        **_generate_gate_tables(draw),
        **_generate_watch_tables(draw),
    }


def _rows(
    draw: random.Random, count: int, key: str | None, **choices: list
) -> list[dict]:
    """Generate rows by sampling each column from its choices, with sequential IDs in the `key` column if given."""
    rows = [
        {name: draw.choice(values) for name, values in choices.items()}
        for _ in range(count)
    ]
    return [row | {key: row_id} for row_id, row in enumerate(rows)] if key else rows


def _build_label_rules() -> list[dict]:
    rules = [
        rule | {"rule_set": rule_set}
        for rule in _LINE_RULES
        for rule_set in ("order", "enlarged")
    ]
    rules += [
        dict(zip(("rule_set", "label", "keywords"), rule)) for rule in _OTHER_RULES
    ]
    defaults = {"object_null_ok": False, "division_null_ok": False}
    return [defaults | rule | {"rule_rank": rank} for rank, rule in enumerate(rules)][
        ::-1
    ]


def _generate_procurement_tables(draw: random.Random) -> dict[str, list]:
    dimensions = _rows(
        draw,
        250,
        None,
        organization_id=[1, 1, 2, 3, None],
        site_id=[5, 6, 7, 999],
        construction_object_id=[10, 11, 12, None],
        nomenclature_id=[*range(100, 114), None],
        measure_unit_id=[20, 20, 20, 21],
        month_id=[31, 32, 35, 36, 37, 42, 43, None],
        procurement_plan_type=["Materials", "Materials", None],
        doc_date=[date(2025, 1, 1), date(2025, 6, 1), None],
        division=["a", "b", "a;b", ";", " a", "", None],
        nomenclature=["1", "11", None],
        reserve_document=["IO", "IO1", "io", "IO2", "IO3", "IO4", None],
    )
    measures = {
        "quantity": [0.0, 0.5, -0.5, 0.003, 2.5, float("nan"), None],
        "cost": [0.0, 0.5, 1500.0, -1500.0, 2.5e6, float("nan"), None],
    }

    def generate_lines(count: int, **extra_choices: list) -> list[dict]:
        rows = [
            row | draw.choice(dimensions)
            for row in _rows(draw, count, "line_id", **measures, **extra_choices)
        ]
        return [row | {"internal_order": row["reserve_document"]} for row in rows]

    years = [2025, 2025, 2025, 2024, None]
    flags = ["Да", "Нет", "", None]
    return {
        "enlarged_plan_lines": [
            line
            for line in generate_lines(150, period_id=[25, 26, 27, None])
            if line["organization_id"] != 2
        ],
        "order_plan_lines": generate_lines(
            120,
            report_period_year=years,
            previous_period_fact_exists=flags,
            planned=[1, None],
        ),
        "order_fact_lines": generate_lines(300, provision_year=years),
    }


def _generate_gate_tables(draw: random.Random) -> dict[str, list]:
    days = [
        date(2024, 12, 31),
        date(2025, 1, 1),
        date(2025, 3, 9),
        date(2025, 12, 30),
        date(2025, 12, 31),
        date(2026, 1, 1),
    ]
    events = _rows(
        draw,
        4000,
        "event_id",
        moment=[
            datetime.combine(day, time_of_day)
            for day in days
            for time_of_day in _TIMES_OF_DAY
        ]
        + [None],
        utc_offset_min=[180, 180, 180, 420, -3000, None],
        person_id=[*range(45), *[0] * 20, None],
        transaction_type=[ENTRY, 52, EXIT, EXIT, 53, None],
        master_system_id=[HOME, HOME, ABROAD, ABROAD, None],
        territory_id=[PERIMETER_GATE] * 4 + [63, None],
        loaded_at=[
            datetime(2025, 11, 30),
            datetime(2025, 12, 1),
            datetime(2025, 12, 16),
            datetime(2025, 12, 31, 7),
        ],
    )
    badge_holders = _rows(
        draw,
        40,
        "person_id",
        last_name=["Ash", "Ёж", ' "Q", '],
        first_name=["Bo", ""],
        middle_name=["C", "C", "D", None],
        org_id=[3, 4, 5, 6, 7, 8, 13, 20] * 2 + [1, 9, 10, 12, None],
        position_name=[
            "Senior Welder",
            "WELDER",
            "Cook",
            "ТОКАРЬ",
            "welder ",
            "big boss",
            "",
            None,
        ],
        employee_id=[*range(14), None],
    )
    badge_holders[0] |= {"middle_name": "Shared", "org_id": 3}
    flags = [True, True, False, None]
    return {
        "gate_events": events + draw.choices(events[:300], k=400),
        "badge_holders": badge_holders,
        "employees": _rows(
            draw,
            12,
            "employee_id",
            outstaff=flags,
            position_id=[80, 84, None],
            has_smartwatch=flags,
        ),
    }


def _generate_watch_tables(draw: random.Random) -> dict[str, list]:
    days = [
        date(2025, 1, 14),
        date(2025, 12, 1),
        date(2025, 12, 31),
        date(2026, 1, 1),
        date(2026, 1, 14),
        date(2026, 1, 15),
    ]
    timestamps = [
        datetime.combine(day, t) for day in days for t in (time(0), time(23, 59, 59))
    ] + [None]
    employee_ids = [*range(14), None]
    assignments = _rows(
        draw,
        700,
        None,
        employee_id=employee_ids,
        name=["A  B C", "A B C", "Я Ю Э Щ Ш", "", None],
        profession=[" crane operator ", None],
        project=["P", "P", "Q", "R/1", None],
        division=["a", "b", "TOTAL:", None],
        assign_time=timestamps,
        return_time=[datetime(2026, 1, 20), None],
        shift=["Day"],
        manager=["M", None],
    )
    readings = _rows(
        draw,
        900,
        None,
        employee_id=employee_ids,
        start_date=timestamps,
        activity_type=["Break", "Movements", "Work"] * 3 + ["work", None],
        activity_time=[
            "00:00:00",
            "00:10:00",
            "00:30:00",
            "00:40:00",
            "06:00:00",
            "06:00:01",
            "07:61:00",
            "n/a",
            None,
        ],
    )
    return {
        "watch_assignments": assignments + assignments[:50],
        "watch_readings": readings,
    }


def _generate_cells(draw: random.Random) -> list[tuple]:
    unit_map = {
        0: ["1.1North", "Number", "Group", "Unit", "9"],
        1: ["1.1North", "1.1", "One", "North", "1"],
        2: ["8.10Any", "8.10", "Two", "Any", " 2 "],
        3: ["8.10Any", "8.10", "Two", "Any", "2"],
        5: ["2Acme", "2", "One", "Acme", "n/a"],
        6: ["x", "3", "One", "Short", "3"],
    }
    cells = sheet("lookup/unit_map.xlsx", "unit_map", unit_map) + sheet(
        "old/unit_map.xlsx", "unit_map", unit_map
    )
    exports = [
        f"fleet/{depot}/2025-{month}-30/{name}.xlsx"
        for depot in "ab"
        for month in (10, 11)
        for name in "xy"
    ]
    for layout in (*LAYOUTS, DEVICE_SHEET, NEED_SHEET):
        for workbook in [*draw.sample(exports, 6), "loose/file.xlsx"]:
            cells += _generate_sheet(draw, workbook, layout)
        cells.append(("fleet/a/2025-12-30/blank.xlsx", layout.sheet, 0, 0, None))
    return cells


def _generate_sheet(draw: random.Random, workbook: str, layout: Layout) -> list[tuple]:
    """Generate a sheet with named columns at random positions, sometimes with a duplicate or missing header."""
    positional_fields = {
        field.place: field for field in layout.fields if isinstance(field.place, int)
    }
    named_fields = [field for field in layout.fields if isinstance(field.place, str)]
    named_fields = draw.choice(
        [
            named_fields,
            named_fields,
            named_fields + named_fields[-1:],
            draw.sample(named_fields, len(named_fields))[1:],
        ]
    )
    unused_columns = [column for column in range(26) if column not in positional_fields]
    columns = positional_fields | dict(
        zip(draw.sample(unused_columns, len(named_fields)), named_fields)
    )
    header = {
        column: (
            draw.choice(["", "Other", None])
            if column in positional_fields
            else field.place
        )
        for column, field in columns.items()
    }
    rows = {layout.header_row: header}
    if layout.stamp:
        rows[layout.stamp[0]] = {
            layout.stamp[1]: draw.choice(["October", "", None]),
            40: "preamble",
        }
    for row_no in range(layout.header_row + 1, layout.header_row + 13):
        rows[row_no] = {
            column: draw.choice(
                _NUMBERS if field.numeric else _CELL_TEXTS.get(field.name, _WORDS)
            )
            for column, field in columns.items()
        }
    return sheet(workbook, layout.sheet, rows | {50: {0: None}, 51: {28: "footer"}})
