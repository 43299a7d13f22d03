"""Test the fleet analyses against hand-calculated examples."""

from datetime import date

import pytest

from sitetally.plans.fleet import analysis, fuel, layouts, report
from tests.support import create_df, collect_sorted_rows


@pytest.fixture
def loaded(spark):
    """Return a factory that builds a loaded sheet DataFrame from ('DEPOT/EXPORT_DATE', *column_values) tuples."""

    def create_sheet_df(layout, columns: str = "", *rows: tuple):
        records = [
            {"workbook": f"fleet/{export_path}", **dict(zip(columns.split(), values))}
            for export_path, *values in rows
        ]
        return create_df(
            spark,
            [row | {"row_no": row_no} for row_no, row in enumerate(records)],
            layout.schema,
        )

    return create_sheet_df


def test_service_costs_use_first_matching_cost_group(loaded):
    lines = [
        ("a/1", "wash", 10),
        ("a/1", "wash", 10),
        ("a/1", "tyre", None),
        ("a/1", "oil", 5),
        ("a/1", None, 99),
    ]
    groups = [("x", "wash", "Care"), ("x", "wash", "Repair"), ("x", "tyre", "Care")]
    service_df = loaded(layouts.SERVICE, "cost_item amount", *lines)
    totals_df = analysis.service_cost_by_group(
        service_df, loaded(layouts.COST_ITEMS, "cost_item cost_group", *groups)
    )
    assert collect_sorted_rows(
        totals_df, "total_level", "cost_group", "cost_item", "line_count", "amount"
    ) == [
        (0, "Care", "tyre", 1, 0),
        (0, "Care", "wash", 2, 20),
        (0, "Unknown", "oil", 1, 5),
        (1, "Care", None, 3, 20),
        (1, "Unknown", None, 1, 5),
        (2, None, None, 4, 25),
    ]


def test_debt_summary_uses_latest_sheet_per_depot_and_debt_type(loaded):
    """Depot c's latest sheet supersedes the older one even though its only row has a blank client name."""
    receivables = [
        ("a/1", "Acme", 999),
        ("a/2", " Acme ", 100),
        ("b/1", "Acme", 20),
        ("c/1", "Acme", 7),
        ("c/2", " ", 1),
    ]
    payables = [("a/1", "Acme", 50), ("d/1", "acme", 5)]
    debt_dfs = loaded(layouts.CLIENT_DEBT, "client debt", *receivables), loaded(
        layouts.SUPPLIER_DEBT, "supplier debt", *payables
    )
    assert collect_sorted_rows(
        analysis.debt_summary(*debt_dfs),
        "counterparty",
        "depots",
        "receivable",
        "payable",
        "net",
    ) == [
        ("Acme", 2, 120, 50, 70),
        ("acme", 1, 0, 5, -5),
    ]


def test_vehicle_usage_counts_each_source_row_once(loaded):
    usage_df = analysis.vehicle_month_usage(
        loaded(
            layouts.TELEMATICS,
            "vehicle mileage fuel_used",
            ("a/1", "Van", 150, 20),
            ("a/1", " Van", 50, 4),
        ),
        loaded(
            layouts.OWN_COST,
            "vehicle billed_hours amount",
            ("a/1", "Van", 8, 80),
            ("a/1", "Van", 8, 80),
        ),
        loaded(
            layouts.SERVICE,
            "vehicle amount",
            ("a/1", "Van", 100),
            ("a/2", "Van", 9),
            ("a/1", "", 1),
        ),
    )
    assert collect_sorted_rows(usage_df) == [
        ("a", "1", "Van", 200, 24, 16, 160, 100, 12, 0.5),
        ("a", "2", "Van", 0, 0, 0, 0, 9, None, None),
    ]


def test_fuel_regression_requires_five_readings_and_two_distinct_mileages(loaded):
    """The van's fit has an intercept of 2 litres and a slope of 0.1 litres/km, with residuals that cancel out."""
    rows = [
        ("a/1", "Van", km, litres)
        for km, litres in [(0, 3), (10, 2), (20, 4), (30, 4), (40, 7), (50, None)]
    ]
    rows += [("a/1", "Crane", 10, litres) for litres in range(6)] + [
        ("a/1", "Bus", km, km) for km in range(4)
    ]
    readings_df = fuel.filter_valid_readings(
        loaded(layouts.TELEMATICS, "vehicle mileage fuel_used", *rows)
    )
    predictions = collect_sorted_rows(
        fuel.expected_fuel(readings_df, fuel.fit_fuel_regressions(readings_df)),
        "vehicle",
        "expected_fuel",
    )
    assert predictions == [("Van", pytest.approx(litres)) for litres in (2, 3, 4, 5, 6)]


def test_order_summary_computes_top_reason_per_grouping_level(loaded):
    rows = [
        ("a/1", "Acme ", "own", "no driver", 3, 10),
        ("b/1", "Acme", "own", "late", 2, 10),
        ("a/1", "Acme", "", "late", 1, None),
        ("a/1", "Footer", "own", "none", None, None),
        ("a/2", None, "own", "late", 0, 5),
    ]
    orders_df = loaded(
        layouts.VEHICLE_ORDERS,
        "customer ownership reject_reason rejected_count total_count",
        *rows,
    )
    summary_df = analysis.order_summary(orders_df)
    assert collect_sorted_rows(
        summary_df.filter("export_date = '1'"),
        "customer",
        "ownership",
        "rejected_pct",
        "top_reason",
    ) == [
        (None, None, 30, "late"),
        (None, "Unknown", None, "late"),
        (None, "own", 25, "no driver"),
        ("Acme", None, 30, "late"),
        ("Acme", "Unknown", None, "late"),
        ("Acme", "own", 25, "no driver"),
    ]
    assert (
        collect_sorted_rows(
            summary_df.filter("export_date = '2'"), "rejected_pct", "top_reason"
        )
        == [(0, None)] * 4
    )


def test_trip_backlog_classifies_sheets_as_outstanding_timed_or_unparseable(loaded):
    rows = [
        ("a/1", "Ann", "01.03.2025 23:00:00", "04.03.2025"),
        ("a/2", " Ann", "2025-03-02T02:00:00+07:00", " 28.02.2025"),
        ("a/1", "Ann", "05.03.25 10:00", " - "),
        ("a/1", "Ann", None, None),
        ("a/1", "Ann", "01.01.2025 10:00:00", "31.02.2025"),
        ("a/1", "Ann", "soon", "04.03.2025"),
        ("b/1", "Ann", "01.03.2025 10:00:00", "4.3.2025"),
        ("a/1", " ", None, None),
    ]
    assert collect_sorted_rows(
        analysis.trip_backlog(
            loaded(layouts.TRIPS, "driver finished_text handed_in_text", *rows)
        )
    ) == [
        ("a", "Ann", 6, 2, 2, 2, 1.0, 3, date(2025, 3, 5)),
        ("b", "Ann", 1, 0, 0, 1, None, None, None),
    ]


def test_headline_distinguishes_missing_sheet_from_null_value(loaded):
    tables = {layout.sheet: loaded(layout) for layout in layouts.LAYOUTS}
    tables["stock"] = loaded(
        layouts.STOCK,
        "closing_value",
        ("a/1", 1.5),
        ("a/1", 1.5),
        ("a/2", None),
        ("short", 9),
    )
    tables["trips"] = loaded(layouts.TRIPS, "trip_count", ("a/1", 4))
    assert collect_sorted_rows(
        report.headline(tables),
        "depot",
        "export_date",
        "stock_value",
        "trip_count",
        "mileage",
    ) == [
        ("a", "1", 3, 4, None),
        ("a", "2", 0, None, None),
    ]
