"""Test procurement rules, reports and audits against hand-calculated examples."""

from datetime import date
from decimal import Decimal

import pytest

from sitetally.plans.procurement import labels, queries, reports
from sitetally.plans.procurement.mart import PLAN_FLAG_COLUMN, MART
from sitetally.sinks.scratch import materialize
from sitetally.sources.schemas import SCHEMAS
from tests.support import create_df, collect_sorted_rows, sheet, write_sources

LINES_SCHEMA = (
    "line_id int, "
    + ", ".join(f"{name} string" for name in labels.ATTRIBUTES)
    + ", cost double"
)


def build_rule(rank: int, label: str, rule_set: str = "order", **conditions) -> dict:
    defaults = {"object_null_ok": False, "division_null_ok": False}
    return (
        {"rule_rank": rank, "rule_set": rule_set, "label": label}
        | defaults
        | conditions
    )


RULES = [
    build_rule(30, "not yard", contractor="Acme", site="North", division_not="Yard"),
    build_rule(
        10,
        "shop or none",
        contractor="Acme",
        site="North",
        divisions=["Shop"],
        division_null_ok=True,
    ),
    build_rule(40, "tower", site="South", plan_types=["annual"], objects=["Tower"]),
    build_rule(50, "other division", contractor="Bolt", division_not="Yard"),
    build_rule(60, "too late", contractor="Acme", divisions=["Shop"]),
    build_rule(70, "nobody's", contractor="Crane"),
]
LINES_TO_LABEL = [
    (1, "Acme", "North", None, None, "Shop", 1),
    (2, "Acme", "North", None, None, None, 2),
    (3, "Acme", "North", None, None, "Mill", 4),
    (4, "Acme", "North", None, None, "Yard", 8),
    (5, "Acme", "North", None, None, "Shop;Mill", 16),
    (6, None, "South", "annual", "Tower", None, 32),
    (7, None, "South", "annual", None, None, 64),
    (8, "Bolt", "North", None, None, None, 128),
    (9, "acme ", "North", None, None, "Shop", 256),
]


@pytest.fixture(scope="module")
def ruled(spark) -> tuple:
    return create_df(spark, LINES_TO_LABEL, LINES_SCHEMA), create_df(
        spark, RULES, SCHEMAS["label_rules"]
    )


def test_lowest_rank_matching_rule_assigns_label(ruled):
    lines_df, rules_df = ruled
    assert dict(
        collect_sorted_rows(
            labels.build_rule_book(rules_df).classify(lines_df, "label"),
            "line_id",
            "label",
        )
    ) == {
        1: "shop or none",
        2: "shop or none",
        3: "not yard",
        4: None,
        5: "not yard",
        6: "tower",
        7: None,
        8: None,
        9: None,
    }


def test_rule_coverage_marks_rules_active_shadowed_or_unused(ruled):
    assert collect_sorted_rows(
        labels.compute_rule_coverage(*ruled),
        "rule_rank",
        "matched_lines",
        "won_lines",
        "rule_state",
    ) == [
        (10, 2, 2, "active"),
        (30, 3, 2, "active"),
        (40, 1, 1, "active"),
        (50, 0, 0, "unused"),
        (60, 1, 0, "shadowed"),
        (70, 0, 0, "unused"),
    ]


def test_unlabelled_spend_reports_near_matches(ruled):
    assert collect_sorted_rows(
        labels.unlabelled_spend(*ruled), "cost", "near_label"
    ) == [
        (8, None),
        (64, None),
        (128, None),
        (256, "shop or none"),
    ]


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    order_defaults = {
        "internal_order": "IO-1",
        "report_period_year": 2025,
        "site_id": 1,
        "month_id": 2,
    }
    delivery_defaults = {
        "reserve_document": "IO-1",
        "provision_year": 2025,
        "month_id": 2,
    }
    return write_sources(
        tmp_path_factory.mktemp("procurement"),
        ref_entries=[
            (1, "site", "North"),
            (2, "month", "Март"),
            (3, "period", "2025 г."),
        ],
        label_rules=[build_rule(1, "shop", "enlarged", divisions=["Shop"])],
        enlarged_plan_lines=[
            {
                "line_id": 1,
                "division": "Shop;Mill",
                "period_id": 3,
                "site_id": 1,
                "month_id": 2,
                "cost": 5,
            },
            {
                "line_id": 2,
                "division": "Mill;Shop",
                "month_id": 2,
                "cost": float("nan"),
            },
        ],
        order_plan_lines=[
            order_defaults
            | {
                "line_id": 1,
                "nomenclature": "bolt",
                "quantity": 4,
                "cost": 40,
                PLAN_FLAG_COLUMN: "Нет",
            },
            order_defaults
            | {
                "line_id": 2,
                "nomenclature": "bolt",
                "quantity": 2,
                PLAN_FLAG_COLUMN: "Да",
                "report_period_year": 2024,
            },
            order_defaults
            | {"line_id": 3, "nomenclature": "nut", "quantity": 1, "cost": 2},
            order_defaults
            | {"line_id": 4, "nomenclature": "pipe", "quantity": 1, "month_id": None},
        ],
        order_fact_lines=[
            delivery_defaults
            | {
                "line_id": 1,
                "nomenclature": "bolt",
                "quantity": 5,
                "cost": 50,
                "doc_date": date(2025, 3, 9),
            },
            delivery_defaults
            | {"line_id": 2, "nomenclature": "nut", "quantity": 1, "cost": 3},
            delivery_defaults
            | {"line_id": 3, "nomenclature": "rope", "quantity": 9, "cost": 7},
        ],
    )


def test_budget_line_is_labelled_by_first_division(spark, source):
    loaded_df = queries.procurement_enlarged_load(spark, source)
    assert collect_sorted_rows(
        loaded_df, "line_id", "year_text", "directory_label"
    ) == [(1, "2025", "shop"), (2, None, None)]


def test_reports_lines_missing_site_or_month(spark, source):
    incomplete_df = queries.procurement_incomplete_lines(spark, source).filter(
        "branch != 'fact'"
    )
    assert collect_sorted_rows(incomplete_df) == [
        ("enlarged", 2, True, False),
        ("plan", 4, False, True),
    ]


def test_fulfilment_compares_order_and_delivery_totals(spark, source):
    assert [
        row[1:] for row in collect_sorted_rows(queries.order_fulfilment(spark, source))
    ] == [
        ("bolt", 2, 1, 6, 40, 5, 50, date(2025, 3, 9), "partial"),
        ("nut", 1, 1, 1, 2, 1, 3, None, "complete"),
        ("pipe", 1, 0, 1, 0, 0, 0, None, "open"),
        ("rope", 0, 1, 0, 0, 9, 7, None, "unordered"),
    ]


def test_delivery_inherits_plan_flag_from_order_in_another_year(spark, source):
    assert collect_sorted_rows(
        queries.month_compare(spark, source),
        "e_c",
        "p_c",
        "in_plan_cost",
        "off_plan_cost",
    ) == [(5, 42, 50, 50)]


def test_audit_detects_delivery_double_counted_under_two_flags(spark, source):
    audit_df = queries.procurement_load_audit(spark, source)
    assert collect_sorted_rows(
        audit_df,
        "branch",
        "year_label",
        "source_rows",
        "row_gap",
        "mart_cost",
        "cost_gap",
        "reconciled",
    ) == [
        ("enlarged", "", 1, 0, Decimal(0), 0, True),
        ("enlarged", "2025 год", 1, 0, Decimal(5), 0, True),
        ("fact", "2025 год", 3, 0, Decimal(110), 50, False),
        ("plan", "2024 год", 1, 0, Decimal(0), 0, True),
        ("plan", "2025 год", 3, 0, Decimal(42), 0, True),
    ]


@pytest.fixture(scope="module")
def base(spark):
    columns = (
        "month_number",
        "month_name",
        "item_label",
        "directory_label",
        PLAN_FLAG_COLUMN,
        "e_c",
        "p_c",
        "f_c",
        "p_q",
        "f_q",
    )
    rows = [
        (
            2,
            "Февраль",
            "steel pipe t",
            "1_Build_7_Alpha",
            "Нет",
            2500,
            2000,
            1600,
            2,
            8,
        ),
        (4, "Апрель", "steel pipe t", "1_Build_7_Alpha", "Да", 0, 0, 1234.5, 0, 1.5),
        (4, "Апрель", "rope m", "1_Build_7_Alpha", None, 0, 0, 999, 0, 9),
        (None, None, "rope m", "2_Build_8_Beta", "Нет", 1500, 500, 0, 0, 0),
    ]
    mart_rows = [
        dict(zip(columns, row)) | {"year_label": "2025 год"} for row in rows
    ] + [{"year_label": "2024 год", "e_c": 1}]
    cells = sheet(
        "lookup/unit_map.xlsx",
        "unit_map",
        {0: ["Conc"], 1: ["7Alpha", "8.10", "Build", "Alpha", "3"]},
    )
    base_df = reports.build_report_base(
        create_df(spark, mart_rows, MART.schema),
        create_df(spark, cells, SCHEMAS["sheet_cells"]),
        2025,
    )
    return materialize(base_df)


def test_report_base_splits_deliveries_by_flag_and_maps_units(base):
    assert collect_sorted_rows(
        base,
        "month_number",
        "item_label",
        "unit_number",
        "e_c",
        "in_plan_cost",
        "off_plan_cost",
    ) == [
        (None, "rope m", None, 1500, 0, 0),
        (2, "steel pipe t", "8.10", 2500, 1600, 0),
        (4, "rope m", "8.10", 0, 0, 0),
        (4, "steel pipe t", "8.10", 0, 0, 1234.5),
    ]
    assert collect_sorted_rows(reports.unit_map_gaps(base)) == [
        ("2_Build_8_Beta", 0, "unmapped", 1500, 500, 0, 0)
    ]


EXPECTED_DATASETS = {
    "month_compare": [
        (2, "Февраль", 2500, 2000, 1600, None, "2\nтыс", "2\nтыс", "2\nтыс", None),
        (4, "Апрель", 0.001, 0.001, None, 1234.5, "0", "0", None, "1\nтыс"),
    ],
    "month_cumulative": [
        (2, "Февраль", 2500, 2000, 1600, 0, 2500, 2000, 1600, None),
        (4, "Апрель", 0, 0, 0, 1234.5, 2500, 2000, 1600, 1234.5),
    ],
    # Deliveries are 400 below orders; this dataset reports that shortfall as a percentage of deliveries.
    "unit_plan_fact_table": [
        ("8.10", "Build", "Alpha", 3, 2500, 2000, 1600, 1234, -20, -25)
    ],
    "top_items_by_cost": [
        (1, "steel pipe t", "steel\npipe\nt", 2500, 2000, 1600, 1234.5),
        (2, "rope m", "rope\nm", 1500, 500, 0, 0),
    ],
    "top_items_quantity_ratio": [
        (1, "steel pipe t", 2, 0, 300, 75),
        (2, "rope m", 0, None, None, None),
    ],
    "item_plan_fact_table": [
        ("rope m", 1500, 500, 0, 0, 0, 0, "1 500", "500", "0", "0", "0", "0"),
        (
            "steel pipe t",
            2500,
            2000,
            1600,
            0,
            2,
            8,
            "2 500",
            "2 000",
            "1 600",
            "0",
            "2",
            "8",
        ),
    ],
    "out_of_plan_items": [("steel pipe t", 1234.5, 1.5, "1 234 ₽", "2")],
}


@pytest.mark.parametrize("name", reports.DATASETS)
def test_dataset_matches_expected_rows(base, name):
    assert (
        collect_sorted_rows(
            reports.DATASETS[name](base, reports.WHOLE_YEAR).drop(reports.WHOLE_YEAR)
        )
        == EXPECTED_DATASETS[name]
    )


def test_headline_reports_shortfall_as_percentage_of_orders(base):
    assert collect_sorted_rows(reports.headline(base)) == [
        (4000, 2500, 1600, 1234, 2834, -38, -36, "4 000₽", "2 500₽", "1 600₽", "1 234₽")
    ]
