"""Run the workforce refresh directly on a directory of raw tables, writing to a scratch target."""

from pyspark.sql import DataFrame, SparkSession

from sitetally.plans.gates import queries as gates
from sitetally.plans.watches import queries as watches
from sitetally.plans.workforce.morning import run_morning
from sitetally.sinks.scratch import create_scratch_folder
from sitetally.sources.raw import Sources


def workforce_morning_run(spark: SparkSession, source: str) -> DataFrame:
    """Run the morning refresh and return the stored row count for each of its four loads and three reports."""
    run_df = run_morning(
        Sources(spark, source),
        create_scratch_folder(spark),
        gates.SCOPE,
        gates.RUN_DATE,
        watches.RUN_DATE,
    )
    return run_df.selectExpr("step AS target", "stage", "stored_rows")
