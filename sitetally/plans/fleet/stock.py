"""Reconcile warehouse stock balances and maintain the current stock table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lit, struct, zeroifnull

from sitetally.functions.numbers import round_double
from sitetally.operators.joins import Salt, lookup
from sitetally.plans.fleet.analysis import with_export_metadata
from sitetally.sinks.folders import Folder
from sitetally.sinks.incremental import IncrementalTable, by_bucket
from sitetally.sinks.scratch import materialize
from sitetally.sinks.tables import conform_to_schema

# Maximum closing balance discrepancy, to allow for rounding in the source sheet.
BALANCE_TOLERANCE = 0.01

# `workbook` and `row_no` track each record's lineage. All records for a depot are in the same partition.
CURRENT_STOCK = IncrementalTable(
    "fleet_current_stock",
    "depot string, warehouse string, article string, item_name string, closing_qty double, closing_value double, "
    "first_export string, last_export string, still_listed boolean, workbook string, row_no int",
    partition=by_bucket("depot"),
)


def find_balance_mismatches(stock: DataFrame) -> DataFrame:
    """Return records whose closing quantity or value is not within tolerance of opening + received - issued."""

    def compute_discrepancy(measure: str) -> Column:
        components = (
            zeroifnull(f"{prefix}_{measure}")
            for prefix in ("opening", "received", "issued", "closing")
        )
        opening, received, issued, closing = components
        return round_double(closing - (opening + received - issued)).alias(
            f"{measure}_gap"
        )

    discrepancies = stock.select(
        "workbook",
        "row_no",
        "warehouse",
        "article",
        compute_discrepancy("qty"),
        compute_discrepancy("value"),
    )
    return discrepancies.filter(
        greatest(F.abs("qty_gap"), F.abs("value_gap")) > BALANCE_TOLERANCE
    )


def upsert_exports(stock: DataFrame, target: Folder) -> None:
    """Upsert loaded stock sheets into CURRENT_STOCK, publishing after each export date, oldest first.

    Each article keeps the values from its latest export regardless of merge order, so the upsert
    is idempotent and an interrupted run can safely be retried.
    """
    exports = with_export_metadata(stock.dropna(subset=["warehouse", "article"]))
    # `still_listed` is null until a record is merged, which marks an incoming record as newer than its stored version.
    tracking_columns = {
        "first_export": col("export_date"),
        "last_export": col("export_date"),
        "still_listed": lit(None).cast("boolean"),
    }
    updates = materialize(
        conform_to_schema(
            exports.withColumns(tracking_columns), CURRENT_STOCK.schema
        ).sortWithinPartitions("last_export")
    )
    for (export_date,) in (
        updates.select("last_export")
        .distinct()
        .orderBy("last_export")
        .toLocalIterator()
    ):
        CURRENT_STOCK.merge(
            target, updates.filter(col("last_export") == export_date), _get_latest_lines
        )


def _get_latest_lines(lines: DataFrame) -> DataFrame:
    ordering_cols = ("last_export", "workbook", isnull("still_listed"), "row_no")
    latest_record = F.max(
        struct(*ordering_cols, "item_name", "closing_qty", "closing_value")
    ).alias("newest")
    articles = lines.groupBy("depot", "warehouse", "article").agg(
        F.min("first_export").alias("first_export"), latest_record
    )
    latest_exports = lines.groupBy("depot").agg(
        F.max("last_export").alias("depot_export")
    )
    joined = lookup(
        articles, latest_exports, "depot", salt=Salt("article", keys_in=lines)
    )
    return joined.selectExpr(
        "*", "newest.*", "newest.last_export = depot_export AS still_listed"
    )
