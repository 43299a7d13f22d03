"""Variance analysis of delivered versus ordered cost: quantity, price, unordered and unpriced effects.

An item's deliveries are valued at its ordered price. That value minus the ordered cost is the quantity
effect, and the delivered cost minus that value is the price effect. All figures are exact
decimals, so the four effects sum to the total variance to the cent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when, zeroifnull

from sitetally.functions.numbers import whole_quotient
from sitetally.operators.joins import union_by_name
from sitetally.plans.procurement.loads import DELIVERIES, ORDERS
from sitetally.sinks.folders import Folder
from sitetally.sinks.reports import publish_report
from sitetally.sinks.scratch import materialize, scratch_scope

UNIT_YEAR_KEY = ["year_text", "directory_label"]
COSTS = ("ordered_cost", "delivered_cost")
EFFECTS = ("quantity_effect", "price_effect", "unordered_effect", "unpriced_effect")

_ITEM_KEY = ["nomenclature", "measure"]
_MONEY = "decimal(24,2)"
_QUANTITY = "decimal(24,3)"


def item_effects(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute `ordered_qty`, `delivered_qty`, COSTS and EFFECTS per year, label and item.

    A line is `priced` if it has an item, a unit of measure, a cost and a non-zero quantity. Unpriced lines
    are aggregated into one row per year and label with a null item. An item counts as unordered unless its
    ordered quantity is positive net of reversals. Both inputs are aggregated in one shuffle, with no join.
    """
    lines = union_by_name(
        _prepare_variance_input(orders, "ordered"),
        _prepare_variance_input(deliveries, "delivered"),
    )
    quantities = (_total(name, _QUANTITY) for name in ("ordered_qty", "delivered_qty"))
    items = lines.groupBy(*UNIT_YEAR_KEY, "priced", *_ITEM_KEY).agg(
        *quantities, *(_total(name, _MONEY) for name in COSTS)
    )

    ordered_cost, delivered_cost, is_priced = map(col, (*COSTS, "priced"))
    is_ordered = is_priced & (col("ordered_qty") > 0)
    cost_variance = delivered_cost - ordered_cost
    value_cents = whole_quotient(
        _to_scaled_integer("delivered_qty", 1000)
        * _to_scaled_integer("ordered_cost", 100),
        _to_scaled_integer("ordered_qty", 1000),
    )
    valued_items = items.withColumn(
        "value", when(is_ordered, value_cents.cast(_MONEY) / 100).cast(_MONEY)
    )
    effects = (
        col("value") - ordered_cost,
        delivered_cost - col("value"),
        when(is_priced & ~is_ordered, cost_variance),
        when(~is_priced, cost_variance),
    )
    return valued_items.select(
        *items.columns,
        *(
            zeroifnull(effect).cast(_MONEY).alias(name)
            for name, effect in zip(EFFECTS, effects)
        ),
    )


def unit_effects(items: DataFrame) -> DataFrame:
    """Sum the COSTS and EFFECTS from `item_effects` per year and label."""
    return items.groupBy(*UNIT_YEAR_KEY).agg(
        *(_total(name, _MONEY) for name in (*COSTS, *EFFECTS))
    )


def write_variance_report(target: Folder) -> Folder:
    """Overwrite the report's `items` and `totals` datasets from the stored order and delivery tables."""
    folder = target / "reports" / "procurement_variance"
    with scratch_scope(target.spark):
        items = materialize(
            item_effects(ORDERS.table.read(target), DELIVERIES.table.read(target))
        )
        publish_report(
            folder,
            {"items": items, "totals": unit_effects(items)},
            order=[*UNIT_YEAR_KEY, *_ITEM_KEY],
        )
    return folder


def _prepare_variance_input(lines: DataFrame, prefix: str) -> DataFrame:
    decimal_lines = lines.withColumns(
        {"quantity": col("quantity").cast(_QUANTITY), "cost": col("cost").cast(_MONEY)}
    )
    priced_condition = "nomenclature IS NOT NULL AND measure IS NOT NULL AND cost IS NOT NULL AND (quantity != 0) IS TRUE"
    return decimal_lines.withColumn("priced", expr(priced_condition)).selectExpr(
        *UNIT_YEAR_KEY,
        "priced",
        *(f"if(priced, {name}, NULL) AS {name}" for name in _ITEM_KEY),
        f"if(priced, quantity, NULL) AS {prefix}_qty",
        f"cost AS {prefix}_cost",
    )


def _total(name: str, data_type: str) -> Column:
    return zeroifnull(F.sum(name)).cast(data_type).alias(name)


def _to_scaled_integer(name: str, scale_factor: int) -> Column:
    """Scale a decimal column to an integer so Spark can multiply it without rounding."""
    return (col(name) * scale_factor).cast("decimal(38,0)")
