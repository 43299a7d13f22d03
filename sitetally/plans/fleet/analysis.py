"""Cost, debt and usage aggregations over the loaded fleet tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    get,
    grouping_id,
    isnull,
    lit,
    min_by,
    nullif,
    size,
    split,
    struct,
    trim,
    when,
)

from sitetally.functions.numbers import (
    round_double,
    stable_sum,
    stable_sums,
    sum_columns,
    unrounded_sums,
)
from sitetally.functions.times import (
    home_iso_text,
    local_to_utc,
    parse_dotted_date,
    parse_home_time,
    short_date_text,
)
from sitetally.operators.joins import Salt, lookup, union_by_name, prepare_lookup_table
from sitetally.sinks.scratch import materialize


def with_export_metadata(df: DataFrame) -> DataFrame:
    """Add `depot` and `export_date` from a path like fleet/DEPOT/DATE/stock.xlsx. Drop rows whose path is too short."""
    path_parts = split("workbook", "/")
    return df.filter(size(path_parts) >= 3).withColumns(
        {"depot": get(path_parts, 1), "export_date": get(path_parts, 2)}
    )


def filter_named_vehicles(df: DataFrame) -> DataFrame:
    """Trim `vehicle` and drop rows where it is null or empty, such as footers and spacer rows."""
    return df.withColumn("vehicle", trim("vehicle")).filter("vehicle != ''")


def service_cost_by_group(service: DataFrame, cost_items: DataFrame) -> DataFrame:
    """Roll up service costs by item (`total_level` 0), cost group (1) and grand total (2).

    An item with duplicate entries in `cost_items` uses the group from its first row.
    """
    measures = ("record_count", "amount", "net_amount")
    first_group = min_by("cost_group", struct("workbook", "row_no")).alias("cost_group")
    group_lookup = cost_items.groupBy("cost_item").agg(first_group)
    item_totals = service.groupBy("cost_item").agg(
        count("*").alias("line_count"), *unrounded_sums(*measures)
    )
    return (
        lookup(item_totals.filter("cost_item IS NOT NULL"), group_lookup, "cost_item")
        .fillna({"cost_group": "Unknown"})
        .rollup("cost_group", "cost_item")
        .agg(
            bit_count(grouping_id()).alias("total_level"),
            *sum_columns("line_count"),
            *stable_sums(*measures),
        )
        .select("total_level", "cost_group", "cost_item", "line_count", *measures)
    )


def debt_summary(client_debt: DataFrame, supplier_debt: DataFrame) -> DataFrame:
    """Sum receivables and payables per counterparty, using each depot's latest export of each sheet type."""

    def normalize_debt(
        df: DataFrame, counterparty_col: str, debt_type: str
    ) -> DataFrame:
        amounts = [
            f"debt AS {debt_type}",
            f"overdue AS {debt_type}_overdue",
            f"overdue_180 AS {debt_type}_180",
        ]
        return df.selectExpr(
            "workbook",
            "row_no",
            f"'{debt_type}' AS side",
            f"trim({counterparty_col}) AS counterparty",
            *amounts,
        )

    combined = union_by_name(
        normalize_debt(client_debt, "client", "receivable"),
        normalize_debt(supplier_debt, "supplier", "payable"),
    )
    debts = materialize(with_export_metadata(combined))
    latest_exports = prepare_lookup_table(
        debts.groupBy("side", "depot").agg(F.max("export_date").alias("export_date"))
    )
    current_debts = lookup(
        debts.filter("counterparty != ''"),
        latest_exports,
        latest_exports.columns,
        "left_semi",
        salt=Salt("row_no"),
    )
    return current_debts.groupBy("counterparty").agg(
        count_distinct("depot").alias("depots"),
        *stable_sums(
            "receivable",
            "receivable_overdue",
            "receivable_180",
            "payable",
            "payable_overdue",
            "payable_180",
        ),
        stable_sum("coalesce(receivable, -payable)").alias("net"),
    )


def vehicle_month_usage(
    telematics: DataFrame, own_cost: DataFrame, service: DataFrame
) -> DataFrame:
    """Aggregate mileage, fuel, billed work and service cost by depot, monthly export and vehicle."""
    usage = union_by_name(
        telematics.select("workbook", "vehicle", "mileage", "fuel_used"),
        own_cost.selectExpr(
            "workbook", "vehicle", "billed_hours", "amount AS billed_amount"
        ),
        service.selectExpr("workbook", "vehicle", "amount AS service_amount"),
    )
    return (
        filter_named_vehicles(with_export_metadata(usage))
        .groupBy("depot", "export_date", "vehicle")
        .agg(
            *stable_sums(
                "mileage",
                "fuel_used",
                "billed_hours",
                "billed_amount",
                "service_amount",
            )
        )
        .withColumn("litres_per_100km", expr("try_divide(100 * fuel_used, mileage)"))
        .withColumn("service_per_km", expr("try_divide(service_amount, mileage)"))
    )


def order_summary(orders: DataFrame) -> DataFrame:
    """Sum order counts per export date by customer and ownership, with subtotals and totals; null means "all".

    `top_reason` is the reason with the most rejections, with ties broken by name in ascending order.
    """
    count_cols = [
        f"{status}_count"
        for status in ("open", "assigned", "rejected", "done", "total")
    ]
    dimensions = ("customer", "ownership", "reject_reason")
    cleaned_dimensions = {
        name: coalesce(nullif(trim(name), lit("")), lit("Unknown"))
        for name in dimensions
    }
    cleaned_orders = with_export_metadata(
        orders.dropna(how="all", subset=count_cols)
    ).withColumns(cleaned_dimensions)
    grouping_sets = [
        ["export_date", "reject_reason", *keys]
        for keys in (dimensions[:2], ["customer"], ["ownership"], [])
    ]
    # Pre-aggregate at the finest grain so that the grouping sets expand only the aggregated rows.
    pre_aggregated = cleaned_orders.groupBy(*grouping_sets[0]).agg(
        *unrounded_sums(*count_cols)
    )
    reason_totals = pre_aggregated.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        *unrounded_sums(*count_cols)
    )
    rejected_count = round_double(col("rejected_count"))
    top_reason = F.min(
        when(rejected_count > 0, struct(-rejected_count, "reject_reason"))
    )["reject_reason"].alias("top_reason")
    totals = reason_totals.groupBy("export_date", "customer", "ownership").agg(
        *stable_sums(*count_cols), top_reason
    )
    rejected_pct_sql = (
        "try_divide(100 * rejected_count, total_count) + 0 AS rejected_pct"
    )
    return totals.selectExpr("* EXCEPT (top_reason)", rejected_pct_sql, "top_reason")


def trip_backlog(trips: DataFrame) -> DataFrame:
    """Summarize outstanding trip sheets and the days from trip end to submission, per depot and driver."""
    submitted_text = trim("handed_in_text")
    finish_date = col("finished")
    driver_trips = (
        with_export_metadata(trips)
        .withColumn("driver", trim("driver"))
        .filter("driver != ''")
    )
    trip_delays = driver_trips.withColumn(
        "finished", parse_home_time(trim("finished_text")).cast("date")
    ).withColumns(
        {
            "outstanding": _is_blank(submitted_text),
            "delay": datediff(parse_dotted_date(submitted_text), finish_date),
        }
    )
    return trip_delays.groupBy("depot", "driver").agg(
        count("*").alias("trip_rows"),
        count_if("outstanding").alias("outstanding_rows"),
        count("delay").alias("timed_rows"),
        count_if(~col("outstanding") & isnull("delay")).alias("unreadable_rows"),
        avg("delay").alias("mean_delay_days"),
        F.max("delay").alias("max_delay_days"),
        F.min(when(col("outstanding"), finish_date)).alias("oldest_outstanding"),
    )


def trip_finish_times(trips: DataFrame) -> DataFrame:
    """Parse each trip's free-text finish time, distinguishing missing values from invalid ones."""
    finished_text = trim("finished_text")
    local_time = col("local_time")
    is_missing = _is_blank(finished_text)
    return trips.withColumn("local_time", parse_home_time(finished_text)).select(
        "workbook",
        "row_no",
        "finished_text",
        when(is_missing, "missing")
        .when(local_time.isNull(), "invalid")
        .otherwise("parsed")
        .alias("parse_status"),
        local_time,
        local_to_utc(local_time).alias("utc_time"),
        home_iso_text(local_time).alias("iso_text"),
        short_date_text(local_time).alias("day_text"),
    )


def _is_blank(trimmed: Column) -> Column:
    return trimmed.isNull() | trimmed.isin("", "-")
