"""Procurement queries that run directly on a folder of raw tables.

If the underlying job writes output, the query runs it against a scratch target and reads the result back.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sitetally.functions.times import month_number
from sitetally.operators.joins import Salt, union_by_name
from sitetally.plans.procurement import (
    allocation,
    audit,
    labels,
    loads,
    mart,
    nightly,
    reports,
    variance,
)
from sitetally.plans.procurement.loads import BUDGET, DELIVERIES, LOADS, ORDERS, Load
from sitetally.runs import run_concurrently
from sitetally.sinks.folders import Folder
from sitetally.sinks.reports import read_report
from sitetally.sinks.scratch import create_scratch_folder
from sitetally.sources.raw import Sources

REPORT_YEAR = 2025


def procurement_fact_load(spark: SparkSession, source: str) -> DataFrame:
    """Run the daily delivery load and return its lines, enriched with names and the responsible unit."""
    return _load_and_read(spark, source, DELIVERIES)


def procurement_plan_load(spark: SparkSession, source: str) -> DataFrame:
    """Run the daily internal order load and return its lines, enriched with names and the responsible unit."""
    return _load_and_read(spark, source, ORDERS)


def procurement_enlarged_load(spark: SparkSession, source: str) -> DataFrame:
    """Run the daily budget load and return its lines, labelled by their first listed division."""
    return _load_and_read(spark, source, BUDGET)


def procurement_incomplete_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return budget, order and delivery lines missing a site or month, for correction at the source."""
    line_dfs = _read_lines(spark, source, *LOADS, names=("site_name", "month_name"))
    return _union_with_tag(
        "branch",
        {
            load.name: loads.find_incomplete_lines(df)
            for load, df in zip(LOADS, line_dfs)
        },
    )


def plan_fact_mart(spark: SparkSession, source: str) -> DataFrame:
    """Return the mart of budget, orders and deliveries, as written by the nightly build."""
    return mart.MART.read(_build_target_with_mart(Sources(spark, source)))


def fact_plan_flags(spark: SparkSession, source: str) -> DataFrame:
    """Return each delivery with the in-plan or out-of-plan flags of its order lines."""
    flagged = mart.with_plan_flags(*_read_lines(spark, source, DELIVERIES, ORDERS))
    return flagged.selectExpr(
        "line_id",
        "plan_flag",
        "matched",
        "nvl(quantity, 0) AS f_q",
        "nvl(cost, 0) AS f_c",
    )


def early_delivery_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return each budgeted order line's early delivery count and its order's totals weighted by early deliveries."""
    line_dfs = _read_lines(
        spark,
        source,
        ORDERS,
        DELIVERIES,
        BUDGET,
        names=("contractor_name", "site_name", "month_name"),
    )
    budgeted = mart.with_early_totals(*line_dfs).filter("budgeted")
    return budgeted.select("line_id", "early_lines", "total_quantity", "total_cost")


def early_fact_late_plan(spark: SparkSession, source: str) -> DataFrame:
    """Return January to May deliveries whose order has cost planned for June to December."""
    early_deliveries = mart.find_early_deliveries_for_late_orders(
        *_read_lines(spark, source, DELIVERIES, ORDERS, names=("month_name",))
    )
    return early_deliveries.withColumn(
        "month_number", month_number("month_name")
    ).selectExpr(
        "line_id",
        "reserve_document",
        "month_number",
        "nvl(quantity, 0) AS f_q_1_5",
        "nvl(cost, 0) AS f_c_1_5",
    )


def order_fulfilment(spark: SparkSession, source: str) -> DataFrame:
    """Compare ordered and delivered amounts per order and item, including deliveries with no matching order."""
    return mart.compute_fulfilment(*_read_lines(spark, source, ORDERS, DELIVERIES))


def delivery_allocation(spark: SparkSession, source: str) -> DataFrame:
    """Return how much of each order line was delivered early, on time or late, and how much is outstanding."""
    return allocation.allocate_deliveries(
        *_read_lines(spark, source, ORDERS, DELIVERIES, names=("month_name",))
    )


def procurement_variance_report(spark: SparkSession, source: str) -> DataFrame:
    """Write the per-item cost variance report and return the totals per year and label."""
    target = _build_target_with_loads(Sources(spark, source), ORDERS, DELIVERIES)
    return read_report(variance.write_variance_report(target), "totals")


def rule_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Count the lines each rule matches and actually labels, to find unused and shadowed rules."""
    sources = Sources(spark, source)
    return union_by_name(
        *(
            labels.compute_rule_coverage(lines, sources.rules(name))
            for name, lines in _read_lines_by_rule_set(sources).items()
        )
    )


def unlabelled_spend(spark: SparkSession, source: str) -> DataFrame:
    """Return spend that no rule assigns to a unit, with the label it would match ignoring case and extra spaces."""
    sources = Sources(spark, source)
    lines_by_rule_set = _read_lines_by_rule_set(sources)
    return _union_with_tag(
        "rule_set",
        {
            name: labels.unlabelled_spend(lines_by_rule_set[name], sources.rules(name))
            for name in lines_by_rule_set
        },
    )


def unit_map_gaps(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return labels whose cost the reports drop or double-count because of an error in the unit map."""
    return reports.unit_map_gaps(_build_base(spark, source, year))


def procurement_load_audit(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile row counts and cost across sources, loads and the mart, and return the stored audit table."""
    sources = Sources(spark, source)
    target = _build_target_with_mart(sources)
    audit.refresh_audit(sources, target)
    return audit.AUDIT.read(target)


def procurement_nightly_run(spark: SparkSession, source: str) -> DataFrame:
    """Run the nightly refresh and return the row counts and cost of the four stored tables."""
    run_record = nightly.run_nightly(
        Sources(spark, source), create_scratch_folder(spark)
    )
    return run_record.selectExpr(
        "step AS target", "source_rows", "stored_rows", "unlabelled_rows", "stored_cost"
    )


def procurement_weekly_report(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Write all datasets of the weekly report and return its headline totals."""
    sources = Sources(spark, source)
    return read_report(
        reports.write_weekly_report(sources, _build_target_with_mart(sources), year),
        "headline",
    )


def procurement_audience_reports(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Write the weekly report once per audience and return each audience's headline totals."""
    sources = Sources(spark, source)
    headlines = read_report(
        reports.write_audience_reports(sources, _build_target_with_mart(sources), year),
        "headline",
    )
    return headlines.drop(
        *(name for name in headlines.columns if name.endswith("_text"))
    )


def procurement_report_base(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the base of all report datasets: one year of the mart by month, item and reporting unit."""
    return _build_base(spark, source, year).drop(reports.WHOLE_YEAR)


def month_compare(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return budget, order and delivery costs per month, with chart labels."""
    return _build_company_dataset(reports.month_compare, spark, source, year)


def month_cumulative(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return year-to-date budget, order and delivery costs per month."""
    return _build_company_dataset(reports.month_cumulative, spark, source, year).drop(
        *reports.COSTS
    )


def unit_plan_fact_table(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return budget, order and delivery costs per reporting unit, with two percentage differences."""
    return _build_company_dataset(reports.unit_table, spark, source, year)


def top_items_by_cost(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the top ten item groups by budget."""
    return _build_company_dataset(reports.top_items_by_cost, spark, source, year)


def top_items_quantity_ratio(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return quantities as capped percentages of the ordered quantity for the top ten item groups."""
    return _build_company_dataset(reports.top_items_quantity_ratio, spark, source, year)


def item_plan_fact_table(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return cost and quantity per item group, as numbers and formatted text."""
    return _build_company_dataset(reports.item_table, spark, source, year)


def out_of_plan_items(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the item groups with out-of-plan deliveries."""
    return _build_company_dataset(reports.out_of_plan_items, spark, source, year)


def audience_month_cumulative(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return monthly and year-to-date totals for each audience."""
    return _build_audience_dataset(reports.month_cumulative, spark, source, year).drop(
        "month_name"
    )


def audience_top_items(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the top ten item groups by budget for each audience."""
    return _build_audience_dataset(reports.top_items_by_cost, spark, source, year).drop(
        "axis_label"
    )


def _read_lines(
    spark: SparkSession, source: str, *wanted: Load, names: tuple[str, ...] = ()
) -> list[DataFrame]:
    return [
        loads.read_enriched_lines(Sources(spark, source), load, only=names)
        for load in wanted
    ]


def _read_lines_by_rule_set(sources: Sources) -> dict[str, DataFrame]:
    dfs_by_rule_set: dict[str, list[DataFrame]] = {}
    for load in LOADS:
        dfs_by_rule_set.setdefault(load.rule_set, []).append(
            loads.read_enriched_lines(sources, load, only=labels.ATTRIBUTES)
        )
    return {rule_set: union_by_name(*dfs) for rule_set, dfs in dfs_by_rule_set.items()}


def _union_with_tag(tag_column: str, dfs_by_tag: dict[str, DataFrame]) -> DataFrame:
    return union_by_name(
        *(df.select(lit(tag).alias(tag_column), "*") for tag, df in dfs_by_tag.items())
    )


def _load_and_read(spark: SparkSession, source: str, load: Load) -> DataFrame:
    target = create_scratch_folder(spark)
    loads.refresh_load(Sources(spark, source), target, load)
    return load.table.read(target)


def _build_target_with_loads(sources: Sources, *wanted: Load) -> Folder:
    target = create_scratch_folder(sources.spark)

    def write_table(load: Load) -> None:
        load.table.replace(target, loads.labelled_lines(sources, load))

    run_concurrently(sources.spark, *(partial(write_table, load) for load in wanted))
    return target


def _build_target_with_mart(sources: Sources) -> Folder:
    target = _build_target_with_loads(sources, *LOADS)
    mart.refresh_mart(target)
    return target


def _build_base(spark: SparkSession, source: str, year: int) -> DataFrame:
    """Aggregate the report base directly from the lines to avoid the mart's wide shuffle."""
    sources = Sources(spark, source)
    read_tasks = (partial(loads.labelled_lines, sources, load, year) for load in LOADS)
    budget, orders, deliveries = run_concurrently(spark, *read_tasks)
    # A delivery's plan flags can come from order lines of any year.
    all_orders, all_deliveries = _read_lines(spark, source, ORDERS, DELIVERIES)
    salt = Salt(
        "line_id", keys_in=all_deliveries.filter(col(DELIVERIES.year_column) == year)
    )
    flagged = mart.with_plan_flags(deliveries, all_orders, salt)
    return reports.build_report_base(
        mart.union_mart_inputs(budget, orders, flagged),
        sources.read("sheet_cells"),
        year,
    )


def _build_company_dataset(
    build: reports.DatasetBuilder, spark: SparkSession, source: str, year: int
) -> DataFrame:
    return build(_build_base(spark, source, year), reports.WHOLE_YEAR).drop(
        reports.WHOLE_YEAR
    )


def _build_audience_dataset(
    build: reports.DatasetBuilder, spark: SparkSession, source: str, year: int
) -> DataFrame:
    base = reports.expand_by_audience(
        _build_base(spark, source, year), Sources(spark, source).rules("audience")
    )
    return build(base, reports.AUDIENCE)
