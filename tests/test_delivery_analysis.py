"""Tests for delivery allocation and cost variance against hand-calculated results."""

from decimal import Decimal

from sitetally.functions.times import MONTH_NAMES
from sitetally.plans.procurement.allocation import allocate_deliveries
from sitetally.plans.procurement.loads import DELIVERIES, ORDERS
from sitetally.plans.procurement.variance import EFFECTS, write_variance_report
from sitetally.sinks.reports import read_report
from tests.support import NO_BROADCAST_CONF, create_df, collect_sorted_rows, settings

ITEM_KEYS = ("nomenclature", "measure")
DATED_LINES_SCHEMA = "line_id long, reserve_document string, nomenclature string, year_text string, month_name string, quantity double"


def create_dated_lines_df(spark, *lines: tuple):
    """Build a DataFrame from (line_id, order, month, quantity) tuples, where month 1 is January 2025."""
    rows = [
        (
            line_id,
            order,
            "cement",
            str(2025 + (month - 1) // 12),
            MONTH_NAMES[(month - 1) % 12],
            quantity,
        )
        for line_id, order, month, quantity in lines
    ]
    return create_df(spark, rows, DATED_LINES_SCHEMA)


def test_deliveries_are_allocated_fifo_without_double_counting(spark):
    ignored_lines = [(5, "A", 1, -2), (6, None, 1, 1)]
    orders_df = create_dated_lines_df(
        spark,
        (3, "A", 3, 10),
        (1, "A", 5, 10),
        (2, "A", 5, 4),
        (4, "A", 12, 5),
        *ignored_lines,
    )
    deliveries_df = create_dated_lines_df(
        spark,
        (1, "A", 2, 4),
        (2, "A", 3, 8),
        (3, "A", 5, 8),
        (4, "A", 13, 6),
        (5, None, 1, 9),
    )
    assert collect_sorted_rows(allocate_deliveries(orders_df, deliveries_df)) == [
        (1, 10, 2, 10, 10, 0, 0),
        (2, 4, 0, 0, 4, 0, 8),
        (3, 10, 4, 10, 10, 0, 0),
        (4, 5, 0, 0, 2, 3, None),
    ]


def test_returns_reopen_line_and_negative_net_quantity_allocates_nothing(spark):
    orders_df = create_dated_lines_df(
        spark,
        (1, "refilled", 4, 5),
        (2, "returned", 4, 5),
        (3, "negative", 4, 5),
        (4, "never", 4, 0.001),
    )
    deliveries_df = create_dated_lines_df(
        spark,
        *(
            (0, "refilled", month, quantity)
            for month, quantity in [(1, 5), (2, -3), (9, 7)]
        ),
        *(
            (0, "returned", month, quantity)
            for month, quantity in [(1, 5), (4, None), (6, -1)]
        ),
        (0, "negative", 1, -2),
    )
    min_qty = Decimal("0.001")
    assert collect_sorted_rows(allocate_deliveries(orders_df, deliveries_df)) == [
        (1, 5, 2, 2, 5, 0, -3),
        (2, 5, 5, 5, 4, 1, None),
        (3, 5, 0, 0, 0, 5, None),
        (4, min_qty, 0, 0, 0, min_qty, None),
    ]


def test_large_standing_order_is_allocated_across_partitions(spark):
    orders_df = create_dated_lines_df(
        spark,
        *((line_id, "standing", 1 + line_id // 1000, 1) for line_id in range(12_000)),
    )
    with settings(spark, NO_BROADCAST_CONF):
        allocations = collect_sorted_rows(
            allocate_deliveries(
                orders_df, create_dated_lines_df(spark, (0, "standing", 6, 7000.5))
            ),
            "line_id",
            "open_qty",
        )
    assert [open_qty for _, open_qty in allocations] == [0] * 7000 + [
        Decimal("0.5")
    ] + [1] * 4999


def test_effects_sum_to_total_cost_variance(spark, target):
    def overwrite_table(load, *lines: tuple) -> None:
        rows = [
            dict(zip((*ITEM_KEYS, "quantity", "cost"), line), year_text="2025")
            for line in lines
        ]
        load.table.replace(target, create_df(spark, rows, load.table.schema))

    cancelled_lines = [("pipe", "m", 3, 30), ("pipe", "m", -3, -29)]
    half_cent_lines = [("down", "t", 1, 0), ("up", "t", -1, 0)]
    overwrite_table(
        ORDERS,
        ("sand", "t", 10, 100),
        ("down", "t", 2, 0.05),
        ("up", "t", 2, 0.07),
        ("fee", "t", 0, 7),
        *cancelled_lines,
    )
    overwrite_table(
        DELIVERIES,
        ("sand", "t", 12, 150),
        ("sand", "kg", 5, 2),
        (None, "t", 1, 9),
        *half_cent_lines,
    )
    report = write_variance_report(target)
    effects_by_item = {
        row[:2]: tuple(map(float, row[2:]))
        for row in collect_sorted_rows(
            read_report(report, "items"), *ITEM_KEYS, *EFFECTS
        )
    }
    assert effects_by_item == {
        ("sand", "t"): (20, 30, 0, 0),
        ("sand", "kg"): (0, 0, 2, 0),
        ("pipe", "m"): (0, 0, -1, 0),
        ("down", "t"): (-0.03, -0.02, 0, 0),
        ("up", "t"): (-0.11, 0.04, 0, 0),
        (None, None): (0, 0, 0, 2),
    }
    ((year, label, ordered_cost, delivered_cost, *effects),) = collect_sorted_rows(
        read_report(report, "totals")
    )
    assert (year, label, ordered_cost, sum(effects)) == (
        "2025",
        None,
        Decimal("108.12"),
        delivered_cost - ordered_cost,
    )

    overwrite_table(ORDERS)
    assert read_report(write_variance_report(target), "items").count() == 5
