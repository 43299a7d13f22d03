"""Datasets for the charts and tables of the weekly procurement report.

Every dataset is computed from the *report base*, grouped by a `scope` column:
`year_label` for the company-wide report, `audience` for per-audience reports. This lets a single
pass produce any number of reports.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    every,
    expr,
    get,
    isnotnull,
    least,
    lit,
    nullifzero,
    split,
    translate,
    when,
)

from sitetally.functions.numbers import (
    capped_percent,
    decimal_sum,
    stable_sums,
    round_to_long,
    whole_percent,
)
from sitetally.functions.text import grouped_digits, short_label
from sitetally.operators.joins import lookup, union_by_name
from sitetally.operators.ordering import top_n_per_group
from sitetally.operators.sheets import Layout, number, read_sheet, text
from sitetally.plans.procurement.mart import (
    PLAN_FLAG_COLUMN,
    IN_PLAN,
    MART,
    OFF_PLAN,
    year_label,
)
from sitetally.sinks.folders import Folder
from sitetally.sinks.reports import publish_report
from sitetally.sinks.scratch import materialize
from sitetally.sources.raw import Sources

WHOLE_YEAR, AUDIENCE = "year_label", "audience"

# Computes a dataset from the report base and the name of the scope column.
DatasetBuilder = Callable[[DataFrame, str], DataFrame]

UNIT_MAP_WORKBOOK = "lookup/unit_map.xlsx"
UNIT_MAP = Layout(
    "unit_map",
    header_row=0,
    fields=(
        text("unit_key", 0),
        text("unit_number", 1),
        text("unit_group", 2),
        text("unit_name", 3),
        number("unit_order", 4),
    ),
)

TOP_ITEMS = 10
PERCENT_CAP = 300.0

# Replaces a budget or order total of 0, which cannot be plotted on a log scale.
_LOG_FLOOR = 0.001
_CURRENCY = "₽"

COSTS = ("e_c", "p_c", "in_plan_cost", "off_plan_cost")
_QUANTITIES = ("e_q", "p_q", "in_plan_qty", "off_plan_qty")
_UNIT_COLUMNS = ("unit_number", "unit_group", "unit_name", "unit_order")
_SORT_COLUMNS = ("month_number", "unit_order", "item_rank", "item_label")


def build_report_base(mart: DataFrame, cells: DataFrame, year: int) -> DataFrame:
    """Aggregate one year of the mart by month, item and reporting unit, splitting deliveries by plan flag.

    Rule labels have the format `n_group_number_unit`; the unit map join key concatenates the last two parts.
    """
    plan_flag = col(PLAN_FLAG_COLUMN)
    delivery_measures = {
        "in_plan_qty": when(plan_flag == IN_PLAN, col("f_q")),
        "in_plan_cost": when(plan_flag == IN_PLAN, col("f_c")),
        "off_plan_qty": when(plan_flag == OFF_PLAN, col("f_q")),
        "off_plan_cost": when(plan_flag == OFF_PLAN, col("f_c")),
    }
    keys = (WHOLE_YEAR, "month_name", "month_number", "item_label", "directory_label")
    measures = ("e_q", "e_c", "p_q", "p_c", *delivery_measures)
    year_df = mart.filter(col(WHOLE_YEAR) == year_label(lit(str(year))))
    aggregated = (
        year_df.withColumns(delivery_measures)
        .groupBy(*keys)
        .agg(*stable_sums(*measures))
    )

    label_parts = split("directory_label", "_")
    keyed = aggregated.withColumn(
        "unit_key", concat(get(label_parts, 2), get(label_parts, 3))
    )
    unit_map = read_sheet(cells.filter(col("workbook") == UNIT_MAP_WORKBOOK), UNIT_MAP)
    return lookup(keyed, unit_map, "unit_key").selectExpr(
        *keys, "row_no AS map_row", *_UNIT_COLUMNS, *measures
    )


def read_report_base(sources: Sources, target: Folder, year: int) -> DataFrame:
    """Apply `build_report_base` to the stored mart, reading only the partition for `year`."""
    return build_report_base(
        MART.read(target, [str(year)]), sources.read("sheet_cells"), year
    )


def expand_by_audience(base: DataFrame, audience_rules: DataFrame) -> DataFrame:
    """Return each base row once for every `audience` mapped to its unit group."""
    audience_groups = audience_rules.selectExpr(
        f"label AS {AUDIENCE}", "explode(keywords) AS unit_group"
    ).distinct()
    return lookup(base, audience_groups, "unit_group", "inner")


def headline(base: DataFrame, *scope: str) -> DataFrame:
    """Return totals in whole currency units, with order-to-budget and delivery-to-order percentage differences."""
    sums = _sum_measures(base, scope, COSTS).withColumn(
        "fact_cost", col("in_plan_cost") + col("off_plan_cost")
    )
    totals = sums.withColumns(
        {name: round_to_long(F.round(name, 2)) for name in (*COSTS, "fact_cost")}
    )
    budget = col("e_c")
    ordered = col("p_c")
    delivered = col("in_plan_cost")
    differences = {
        "order_diff_pct": whole_percent(ordered - budget, budget),
        "fact_diff_pct": whole_percent(delivered - ordered, ordered),
    }
    return totals.withColumns(
        differences
        | {f"{name}_text": grouped_digits(col(name), _CURRENCY) for name in COSTS}
    )


def month_compare(base: DataFrame, scope: str) -> DataFrame:
    """Return monthly costs with short labels, replacing zeros for the log-scale bar and trend charts."""
    monthly_costs = _sum_measures(
        base.filter("month_number IS NOT NULL"),
        (scope, "month_number", "month_name"),
        COSTS,
    )
    without_zeros = monthly_costs.withColumns(
        {name: nullifzero(_round_to_cents(name)) for name in COSTS}
    )
    chart_df = without_zeros.fillna(_LOG_FLOOR, ["e_c", "p_c"])
    return chart_df.withColumns(
        {f"{name}_label": short_label(col(name)) for name in COSTS}
    )


def month_cumulative(base: DataFrame, scope: str) -> DataFrame:
    """Return monthly costs with year-to-date totals in `cum_` columns. A running total of 0 becomes null."""
    monthly_costs = _sum_measures(
        base.filter("month_number IS NOT NULL"),
        (scope, "month_number", "month_name"),
        COSTS,
    )
    # After aggregation, each window partition has at most twelve rows.
    ytd_window = Window.partitionBy(scope).orderBy("month_number")
    running_totals = {
        f"cum_{name}": nullifzero(_round_to_cents(F.sum(name).over(ytd_window)))
        for name in COSTS
    }
    return monthly_costs.withColumns(
        {name: _round_to_cents(name) for name in COSTS} | running_totals
    )


def unit_table(base: DataFrame, scope: str) -> DataFrame:
    """Return costs per reporting unit. Unlike in `headline`, `fact_diff_pct` is relative to the deliveries."""
    unit_costs = _sum_measures(
        base.dropna(subset=_UNIT_COLUMNS), (scope, *_UNIT_COLUMNS), COSTS
    )
    budget, ordered, delivered, _ = rounded_costs = [F.round(name, 2) for name in COSTS]
    differences = {
        "order_diff_pct": whole_percent(ordered - budget, budget),
        "fact_diff_pct": whole_percent(delivered - ordered, delivered),
    }
    return unit_costs.withColumns(
        {name: value.cast("bigint") for name, value in zip(COSTS, rounded_costs)}
        | differences
    )


def top_items_by_cost(base: DataFrame, scope: str) -> DataFrame:
    """Return the top item groups by budget."""
    axis_label = translate("item_label", " ", "\n").alias("axis_label")
    costs = [_round_to_cents(name).alias(name) for name in COSTS]
    return _top_items(base, scope).select(
        scope, "item_rank", "item_label", axis_label, *costs
    )


def top_items_quantity_ratio(base: DataFrame, scope: str) -> DataFrame:
    """Return budgeted and delivered quantity as capped percentages of ordered quantity for the top item groups."""
    ordered_qty = col("p_q").cast("double")
    numerators = {
        "e_q_pct": "e_q",
        "in_plan_pct": "in_plan_qty",
        "off_plan_pct": "off_plan_qty",
    }
    percentages = [
        capped_percent(col(column).cast("double"), ordered_qty, PERCENT_CAP).alias(name)
        for name, column in numerators.items()
    ]
    return _top_items(base, scope).select(
        scope, "item_rank", "item_label", ordered_qty.alias("p_q"), *percentages
    )


def item_table(base: DataFrame, scope: str) -> DataFrame:
    """Return budgeted, ordered and in-plan delivered cost and quantity per item group, as numbers and text."""
    measures = ("e_c", "p_c", "in_plan_cost", "e_q", "p_q", "in_plan_qty")
    numeric_columns = [col(name).cast("double") for name in measures]
    text_columns = [
        grouped_digits(col(name)).alias(f"{name}_text") for name in measures
    ]
    return _aggregate_items(base, scope).select(
        scope, "item_label", *numeric_columns, *text_columns
    )


def out_of_plan_items(base: DataFrame, scope: str) -> DataFrame:
    """Return item groups whose net out-of-plan cost or quantity exceeds 0.005 in absolute value."""
    cost = col("off_plan_cost")
    quantity = col("off_plan_qty")
    return (
        _aggregate_items(base, scope)
        .filter("greatest(abs(off_plan_cost), abs(off_plan_qty)) > 0.005")
        .select(
            scope,
            "item_label",
            cost.cast("double"),
            quantity.cast("double"),
            grouped_digits(cost, f" {_CURRENCY}").alias("cost_text"),
            grouped_digits(quantity).alias("qty_text"),
        )
    )


def unit_map_gaps(base: DataFrame) -> DataFrame:
    """Return labels that do not match exactly one complete unit map row, with their costs counted once.

    The unit table excludes 'unmapped' labels and those with an 'incomplete' row. Every
    report total counts a 'repeated' label once per matching row.
    """
    labelled = base.filter("directory_label IS NOT NULL").withColumn(
        "complete", least(*map(isnotnull, _UNIT_COLUMNS))
    )
    invalid_mappings = (
        _sum_measures(labelled, ("directory_label", "map_row", "complete"), COSTS)
        .groupBy("directory_label", *COSTS)
        .agg(count("map_row").alias("map_rows"), every("complete").alias("complete"))
        .filter("map_rows > 1 OR NOT complete")
    )
    gap_type = expr(
        "CASE map_rows WHEN 0 THEN 'unmapped' WHEN 1 THEN 'incomplete' ELSE 'repeated' END AS gap"
    )
    return invalid_mappings.select(
        "directory_label",
        "map_rows",
        gap_type,
        *(_round_to_cents(name).alias(name) for name in COSTS),
    )


DATASETS: dict[str, DatasetBuilder] = {
    "month_compare": month_compare,
    "month_cumulative": month_cumulative,
    "unit_plan_fact_table": unit_table,
    "top_items_by_cost": top_items_by_cost,
    "top_items_quantity_ratio": top_items_quantity_ratio,
    "item_plan_fact_table": item_table,
    "out_of_plan_items": out_of_plan_items,
}


def write_weekly_report(sources: Sources, target: Folder, year: int) -> Folder:
    """Overwrite the company-wide report for `year` from the stored mart and return its folder."""
    base = materialize(read_report_base(sources, target, year))
    datasets = {
        name: build(base, WHOLE_YEAR).drop(WHOLE_YEAR)
        for name, build in DATASETS.items()
    }
    folder = target / "reports" / "procurement_weekly" / str(year)
    publish_report(folder, datasets | {"headline": headline(base)}, _SORT_COLUMNS)
    return folder


def write_audience_reports(sources: Sources, target: Folder, year: int) -> Folder:
    """Overwrite all audience reports, one subfolder per audience, and return the parent folder."""
    rules = sources.rules("audience")
    base = materialize(
        expand_by_audience(read_report_base(sources, target, year), rules)
    )
    datasets = {name: build(base, AUDIENCE) for name, build in DATASETS.items()}
    # Add placeholder rows so audiences with no data still get a headline with zero totals.
    all_audiences = union_by_name(base, rules.selectExpr(f"label AS {AUDIENCE}"))
    folder = target / "reports" / "procurement_audiences" / str(year)
    publish_report(
        folder,
        datasets | {"headline": headline(all_audiences, AUDIENCE)},
        _SORT_COLUMNS,
        split_by=AUDIENCE,
    )
    return folder


def _sum_measures(
    base: DataFrame, keys: tuple[str, ...], measures: tuple[str, ...]
) -> DataFrame:
    """Sum `measures` by `keys` as decimals so rounding ties are exact. This is cheap because the base is small."""
    return base.groupBy(*keys).agg(
        *(decimal_sum(name).alias(name) for name in measures)
    )


def _round_to_cents(value: Column | str) -> Column:
    return F.round(value, 2).cast("double")


def _aggregate_items(base: DataFrame, scope: str) -> DataFrame:
    return _sum_measures(base, (scope, "item_label"), COSTS + _QUANTITIES)


def _top_items(base: DataFrame, scope: str) -> DataFrame:
    return top_n_per_group(
        _aggregate_items(base, scope),
        "item_rank",
        TOP_ITEMS,
        [F.round("e_c", 2).desc(), "item_label"],
        [scope],
    )
