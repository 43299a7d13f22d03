"""Allocate deliveries to order lines, FIFO by due month, without double counting.

Within each order and item, lines are sorted by due month and offset by the total quantity of preceding lines.
A line's allocation as of any month is the cumulative delivered quantity above that offset, capped at its
ordered quantity. This avoids joining order lines to individual deliveries: prefix sums for a standing
order are computed in chunks, and its deliveries are pre-aggregated by month before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from sitetally.functions.times import month_number
from sitetally.operators.joins import Salt, lookup
from sitetally.operators.ordering import with_prefix_sums
from sitetally.plans.procurement.loads import DELIVERIES, ORDERS
from sitetally.sinks.folders import Folder
from sitetally.sinks.tables import Table

_ORDER_ITEM_KEY = ["reserve_document", "nomenclature"]
_QUANTITY_TYPE = "decimal(24,3)"

ALLOCATION = Table(
    "delivery_allocation",
    f"line_id bigint, ordered_qty {_QUANTITY_TYPE}, early_qty {_QUANTITY_TYPE}, by_due_qty {_QUANTITY_TYPE}, "
    f"delivered_qty {_QUANTITY_TYPE}, open_qty {_QUANTITY_TYPE}, delay_months bigint",
)


def allocate_deliveries(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Allocate loaded deliveries to loaded orders, returning one row per order line with a positive quantity.

    `early_qty`, `by_due_qty` and `delivered_qty` are the portions of `ordered_qty` fulfilled before the due
    month, by the end of it, and overall; `open_qty` is the remainder. For a fulfilled line, `delay_months`
    is the first month it was fully delivered minus the due month, so it is negative for early fulfilment.

    Returns count as negative deliveries, and any surplus is left unallocated. Ties within a month are broken
    by `line_id`. Lines in either input with a missing order, item, year or calendar month are ignored.
    """
    demand = _select_dated_lines(orders).filter("quantity > 0")
    with_offsets = with_prefix_sums(
        demand, {"ahead": "quantity"}, ["period", "line_id"], _ORDER_ITEM_KEY
    )
    lines = lookup(
        with_offsets,
        _cumulative_deliveries(deliveries),
        _ORDER_ITEM_KEY,
        salt=Salt("line_id", keys_in=demand),
    )

    ordered_qty = col("quantity")
    period = col("period")
    delivered_qty = _allocated_quantity(col("supply"))
    fulfilled_months = F.filter(
        "supply", lambda month: month["so_far"] >= col("ahead") + ordered_qty
    )
    return lines.select(
        "line_id",
        ordered_qty.alias("ordered_qty"),
        _allocated_quantity(
            F.filter("supply", lambda month: month["period"] < period)
        ).alias("early_qty"),
        _allocated_quantity(
            F.filter("supply", lambda month: month["period"] <= period)
        ).alias("by_due_qty"),
        delivered_qty.alias("delivered_qty"),
        (ordered_qty - delivered_qty).cast(_QUANTITY_TYPE).alias("open_qty"),
        when(
            delivered_qty == ordered_qty, get(fulfilled_months, 0)["period"] - period
        ).alias("delay_months"),
    )


def refresh_allocation(target: Folder) -> None:
    """Rebuild ALLOCATION from the stored order and delivery tables."""
    ALLOCATION.replace(
        target,
        allocate_deliveries(ORDERS.table.read(target), DELIVERIES.table.read(target)),
    )


def _select_dated_lines(lines: DataFrame) -> DataFrame:
    period = 12 * col("year_text").cast("bigint") + month_number("month_name")
    quantity = zeroifnull("quantity").cast(_QUANTITY_TYPE)
    return lines.select(
        "line_id", *_ORDER_ITEM_KEY, period.alias("period"), quantity.alias("quantity")
    ).dropna()


def _cumulative_deliveries(deliveries: DataFrame) -> DataFrame:
    """Collect the cumulative delivered quantity (`so_far`) for each month with a delivery, per order and item."""
    monthly = (
        _select_dated_lines(deliveries)
        .groupBy(*_ORDER_ITEM_KEY, "period")
        .agg(F.sum("quantity").alias("quantity"))
    )
    cumulative = monthly.withColumn(
        "so_far",
        F.sum("quantity").over(Window.partitionBy(*_ORDER_ITEM_KEY).orderBy("period")),
    )
    return cumulative.groupBy(*_ORDER_ITEM_KEY).agg(
        sort_array(collect_list(struct("period", "so_far"))).alias("supply")
    )


def _allocated_quantity(cumulative_supply: Column) -> Column:
    available_qty = try_element_at(cumulative_supply, lit(-1))["so_far"] - col("ahead")
    return least(greatest(available_qty, lit(0)), "quantity").cast(_QUANTITY_TYPE)
