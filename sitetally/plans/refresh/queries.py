"""Queries that refresh individual loads from a folder of raw tables into a scratch target."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from sitetally.operators.joins import union_by_name
from sitetally.plans.gates.extract import Scope
from sitetally.plans.gates.marks import YESTERDAY
from sitetally.plans.refresh.loads import LOADS, Settings, refresh_one
from sitetally.sinks.scratch import create_scratch_folder
from sitetally.sinks.versions import Versions
from sitetally.sources.raw import Sources

LONG_SCOPE = Scope(datetime(2024, 12, 1), datetime(2026, 1, 16))

# One day of sequential refreshes: the watch activity load runs twice, and the gate loads use different systems.
CALLS = (
    ("watch_activity_load", Settings()),
    ("procurement_fact_load", Settings()),
    ("stock_sheet_load", Settings()),
    ("shift_day_load", Settings(LONG_SCOPE, "home")),
    ("presence_load", Settings(LONG_SCOPE, "abroad", date(2026, 1, 15))),
    ("watch_manual_daily_load", Settings(run_date=date(2026, 1, 13))),
    ("watch_activity_load", Settings()),
)


def single_load_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Run the seven refreshes in CALLS and summarize each resulting table, including which call last wrote it."""
    sources = Sources(spark, source)
    target = create_scratch_folder(spark)
    manifests, last_calls = {}, {}
    for call_number, (load_name, settings) in enumerate(CALLS, 1):
        refresh_one(load_name, sources, target, settings)
        for name, load in LOADS.items():
            if (
                manifest := Versions(target / load.table.name).latest()
            ) != manifests.get(name):
                manifests[name], last_calls[name] = manifest, call_number
    return union_by_name(
        *(
            _summarize_table(name, call_number, LOADS[name].table.read(target))
            for name, call_number in last_calls.items()
        )
    )


def _summarize_table(name: str, last_call: int, rows: DataFrame) -> DataFrame:
    date_column = next(
        (
            column
            for column in ("shift_date", "work_date", "dt")
            if column in rows.columns
        ),
        expr("date(null)"),
    )
    yesterday_count = (
        count_if(col("day_flag") == YESTERDAY)
        if "day_flag" in rows.columns
        else expr("bigint(null)")
    )
    return rows.agg(
        lit(name).alias("target"),
        lit(last_call).alias("last_call"),
        count("*").alias("stored_rows"),
        F.min(date_column).alias("first_day"),
        F.max(date_column).alias("last_day"),
        yesterday_count.alias("yesterday_rows"),
    )
