"""Build the data mart that compares budget, orders and deliveries.

Orders and deliveries have a many-to-many relationship on document and item, and both are heavily skewed
by one standing order. To avoid line-to-line joins, one side is first aggregated to one row per
join key (or per key and flag) and used as a lookup table for the other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    least,
    lit,
    sign,
    when,
)

from sitetally.functions.numbers import (
    round_double,
    stable_sum,
    stable_sums,
    unrounded_sum,
)
from sitetally.functions.text import NO, YES, concat_ws_strict
from sitetally.functions.times import month_number
from sitetally.operators.joins import Salt, lookup, union_by_name, prepare_lookup_table
from sitetally.operators.skew import HotKeys
from sitetally.plans.procurement.loads import LOADS
from sitetally.sinks.folders import Folder
from sitetally.sinks.tables import Table, conform_to_schema

# `previous_period_fact_exists` indicates whether an order line is outside this year's plan.
PLAN_FLAG_COLUMN = "previous_period_fact_exists"
IN_PLAN, OFF_PLAN = NO, YES

# Deliveries from January through this month count as early.
LAST_EARLY_MONTH = 5

# Report labels for "year" and for an item without a unit of measure.
_YEAR_SUFFIX = " год"
_NO_MEASURE = "пусто"

_ORDER_ITEM_KEY = ["reserve_document", "nomenclature"]
_BUDGET_HOLDER_KEY = ["contractor_name", "site_name"]

_GROUP_KEYS = (
    "contractor_name",
    "division",
    "year_label",
    "site_name",
    "doc_date",
    "procurement_plan_type",
    "construction_name",
    "enlarged_nomenclature",
    "measure",
    "month_name",
    "nomenclature",
    "reserve_document",
    "item_type",
    PLAN_FLAG_COLUMN,
    "planned",
    "directory_label",
)
_MEASURES = (
    "e_q",
    "e_c",
    "p_q",
    "p_c",
    "f_q",
    "f_c",
    "total_quantity",
    "total_cost",
    "f_q_1_5",
    "f_c_1_5",
)

MART = Table(
    "plan_fact_mart",
    "contractor_name string, division string, year_label string, site_name string, doc_date date, "
    "procurement_plan_type string, construction_name string, enlarged_nomenclature string, measure string, "
    "month_name string, month_number int, nomenclature string, reserve_document string, item_type string, "
    "previous_period_fact_exists string, planned smallint, directory_label string, item_label string, "
    "e_q double, e_c double, p_q double, p_c double, f_q double, f_c double, total_quantity double, "
    "total_cost double, f_q_1_5 double, f_c_1_5 double, p_c_n int, f_q_2 double, f_c_2 double, "
    "e_p_q double, e_p_c double",
    partition="coalesce(nullif(regexp_extract(year_label, '^([0-9]{1,4}) ', 1), ''), 'other')",
)


def year_label(year_text: Column) -> Column:
    """Format the year as a label such as '2025 год', or '' if it is null."""
    return coalesce(concat(year_text, lit(_YEAR_SUFFIX)), lit(""))


def with_plan_flags(
    deliveries: DataFrame, orders: DataFrame, salt: Salt = Salt("line_id")
) -> DataFrame:
    """Return each delivery once per distinct `plan_flag` among the order lines for its document and item.

    A delivery with no matching order line is returned once, with `matched` set to false.
    """
    flags = (
        orders.selectExpr(*_ORDER_ITEM_KEY, f"{PLAN_FLAG_COLUMN} AS plan_flag")
        .distinct()
        .withColumn("matched", lit(True))
    )
    return lookup(deliveries, flags, _ORDER_ITEM_KEY, salt=salt).fillna(
        {"matched": False}
    )


def find_hot_order_keys(orders: DataFrame, deliveries: DataFrame) -> HotKeys:
    """Detect hot keys once for all mart joins: standing orders, their main items and high-volume contractors."""
    lines = union_by_name(
        *(
            df.select(*_ORDER_ITEM_KEY, *_BUDGET_HOLDER_KEY)
            for df in (orders, deliveries)
        )
    )
    return HotKeys(lines, _ORDER_ITEM_KEY, ["reserve_document"], _BUDGET_HOLDER_KEY)


def with_early_totals(
    orders: DataFrame,
    deliveries: DataFrame,
    budget: DataFrame,
    once: bool = False,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add the early delivery count and the corresponding order totals to each order line.

    `early_lines` counts deliveries of the line's order and item in early months before its due month.
    `total_quantity` and `total_cost` are the whole order's delivery totals multiplied by `early_lines`,
    or counted at most once if `once` is set. `budgeted` indicates whether the line's contractor
    has a budget for its site.
    """
    month = month_number("month_name")
    cumulative_counts = array(
        *(count_if(col("month") <= cutoff) for cutoff in range(1, LAST_EARLY_MONTH + 1))
    )
    early_deliveries = deliveries.withColumn("month", month).filter(
        col("month") <= LAST_EARLY_MONTH
    )
    item_counts = early_deliveries.groupBy(*_ORDER_ITEM_KEY).agg(
        cumulative_counts.alias("early_up_to")
    )
    order_totals = deliveries.groupBy("reserve_document").agg(
        unrounded_sum("quantity").alias("order_quantity"),
        unrounded_sum("cost").alias("order_cost"),
    )
    budget_holders = (
        budget.select(*_BUDGET_HOLDER_KEY).distinct().withColumn("budgeted", lit(True))
    )

    hot_keys = hot_keys or find_hot_order_keys(orders, deliveries)
    delivery_stats = lookup(
        item_counts,
        order_totals,
        "reserve_document",
        salt=Salt("nomenclature", hot_keys),
    )
    lines = lookup(
        orders, delivery_stats, _ORDER_ITEM_KEY, salt=Salt("line_id", hot_keys)
    )
    lines = lookup(
        lines,
        prepare_lookup_table(budget_holders),
        _BUDGET_HOLDER_KEY,
        salt=Salt("line_id", hot_keys),
    )
    cutoff_month = least(coalesce(month, lit(0)) - 1, lit(LAST_EARLY_MONTH))
    with_counts = lines.withColumn("early_lines", get("early_up_to", cutoff_month - 1))
    multiplier = sign("early_lines") if once else col("early_lines")
    totals = {
        f"total_{name}": round_double(multiplier * col(f"order_{name}"))
        for name in ("quantity", "cost")
    }
    defaults = {
        "budgeted": False,
        "early_lines": 0,
        "total_quantity": 0.0,
        "total_cost": 0.0,
    }
    return (
        with_counts.withColumns(totals)
        .fillna(defaults)
        .drop("early_up_to", "order_quantity", "order_cost")
    )


def find_early_deliveries_for_late_orders(
    deliveries: DataFrame, orders: DataFrame, salt: Salt = Salt("line_id")
) -> DataFrame:
    """Return early deliveries whose order has a positive planned cost in at least one month after LAST_EARLY_MONTH."""
    month = month_number("month_name")
    late_orders = (
        orders.filter(month > LAST_EARLY_MONTH)
        .groupBy("reserve_document", "month_name")
        .agg(stable_sum("cost", decimals=2).alias("cost"))
        .filter("cost > 0")
        .select("reserve_document")
    )
    early_deliveries = deliveries.filter(month <= LAST_EARLY_MONTH)
    return lookup(
        early_deliveries, late_orders, "reserve_document", "left_semi", salt=salt
    )


def union_mart_inputs(
    budget: DataFrame,
    orders: DataFrame,
    flagged_deliveries: DataFrame,
    *extra_inputs: DataFrame,
) -> DataFrame:
    """Union the inputs, with separate quantity and cost measures for each, and add the mart's keys and labels.

    The mart aggregates these rows, so totals at a coarser grain can also be computed directly from them.
    """
    lines = union_by_name(
        _rename_to_mart_columns(budget, "e_q", "e_c"),
        _rename_to_mart_columns(orders, "p_q", "p_c"),
        _rename_to_mart_columns(flagged_deliveries, "f_q", "f_c"),
        *extra_inputs,
    )
    flag = col(PLAN_FLAG_COLUMN)
    key_columns = {
        "year_label": year_label(col("year_text")),
        PLAN_FLAG_COLUMN: when(flag == "", IN_PLAN).otherwise(flag),
    }
    return lines.withColumns(key_columns | _derived_label_columns())


def build_mart(
    budget: DataFrame, orders: DataFrame, deliveries: DataFrame, once: bool = False
) -> DataFrame:
    """Build the MART rows from the three loads. See `with_early_totals` for `once`."""
    budgeted_totals = {
        name: when(col("budgeted"), col(name))
        for name in ("total_quantity", "total_cost")
    }
    hot_keys = find_hot_order_keys(orders, deliveries)
    lines = union_mart_inputs(
        budget,
        with_early_totals(orders, deliveries, budget, once, hot_keys).withColumns(
            budgeted_totals
        ),
        with_plan_flags(deliveries, orders, Salt("line_id", hot_keys)),
        _rename_to_mart_columns(
            find_early_deliveries_for_late_orders(
                deliveries, orders, Salt("line_id", hot_keys)
            ),
            "f_q_1_5",
            "f_c_1_5",
        ),
    )
    in_plan = col(PLAN_FLAG_COLUMN) == IN_PLAN
    derived_columns = {
        "p_c_n": expr("int(p_c != 0)"),
        "f_q_2": when(in_plan, col("f_q")).otherwise(0.0),
        "f_c_2": when(in_plan, col("f_c")).otherwise(0.0),
        "e_p_q": expr("if(e_q = 0, p_q, e_q)"),
        "e_p_c": expr("if(e_c = 0, p_c, e_c)"),
    }
    return conform_to_schema(
        lines.groupBy(*_GROUP_KEYS)
        .agg(*stable_sums(*_MEASURES))
        .withColumns(_derived_label_columns() | derived_columns),
        MART.schema,
    )


def refresh_mart(target: Folder) -> None:
    """Rebuild the mart table from the three loaded tables."""
    MART.replace(target, build_mart(*(load.table.read(target) for load in LOADS)))


def compute_fulfilment(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compare ordered and delivered totals for each document and item in either input.

    Uses a union and groupBy instead of a full outer join, so hot keys are partially aggregated before the shuffle.
    """
    order_renames = {
        "line_id": "plan_line",
        "quantity": "ordered_qty",
        "cost": "ordered_cost",
    }
    delivery_renames = {
        "line_id": "fact_line",
        "quantity": "delivered_qty",
        "cost": "delivered_cost",
    }
    totals = (
        union_by_name(
            orders.drop("doc_date").withColumnsRenamed(order_renames),
            deliveries.withColumnsRenamed(delivery_renames),
        )
        .dropna(subset=_ORDER_ITEM_KEY)
        .groupBy(col("reserve_document").alias("document"), "nomenclature")
        .agg(
            count("plan_line").alias("plan_lines"),
            count("fact_line").alias("fact_lines"),
            *stable_sums(
                "ordered_qty", "ordered_cost", "delivered_qty", "delivered_cost"
            ),
            F.max("doc_date").alias("last_delivery"),
        )
    )
    status = (
        when(col("plan_lines") == 0, "unordered")
        .when(col("fact_lines") == 0, "open")
        .when(col("delivered_qty") >= col("ordered_qty"), "complete")
        .otherwise("partial")
    )
    return totals.withColumn("fulfilment", status)


def _rename_to_mart_columns(
    lines: DataFrame, quantity_column: str, cost_column: str
) -> DataFrame:
    return lines.withColumnsRenamed(
        {
            "quantity": quantity_column,
            "cost": cost_column,
            "plan_flag": PLAN_FLAG_COLUMN,
        }
    )


def _derived_label_columns() -> dict[str, Column]:
    """Return columns derived from the grouping keys, which can be computed after aggregation instead of shuffled."""
    item_label = coalesce(
        concat_ws_strict(" ", "enlarged_nomenclature", "measure"),
        "measure",
        lit(_NO_MEASURE),
    )
    return {"month_number": month_number("month_name"), "item_label": item_label}
