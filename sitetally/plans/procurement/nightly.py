"""The nightly procurement refresh."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, isnull

from sitetally.functions.numbers import stable_sum
from sitetally.plans.procurement.loads import LOADS, Load, refresh_load
from sitetally.plans.procurement.mart import MART, refresh_mart
from sitetally.runs import RunOptions, Step, run_steps
from sitetally.sinks.folders import Folder
from sitetally.sources.raw import Sources

_METRICS_SCHEMA = (
    "source_rows bigint, stored_rows bigint, unlabelled_rows bigint, stored_cost double"
)


def run_nightly(
    sources: Sources, target: Folder, options: RunOptions | None = None
) -> DataFrame:
    """Run the three loads in parallel, then refresh the mart if all succeed. Return the run record."""

    def run_load_step(load: Load) -> dict:
        refresh_load(sources, target, load)
        return _collect_metrics(load.table.read(target), "cost") | {
            "source_rows": get_source_row_count(load)
        }

    def run_mart_step() -> dict:
        refresh_mart(target)
        return _collect_metrics(MART.read(target), "e_c + p_c + f_c") | {
            "source_rows": sum(map(get_source_row_count, LOADS))
        }

    def get_source_row_count(load: Load) -> int:
        return load.table.manifest(target)["source_rows"]

    steps = [Step(load.name, partial(run_load_step, load)) for load in LOADS]
    steps.append(Step("mart", run_mart_step, needs=tuple(load.name for load in LOADS)))
    return run_steps(target, "procurement_nightly", steps, _METRICS_SCHEMA, options)


def _collect_metrics(df: DataFrame, cost_expr: str) -> dict:
    metrics = df.agg(
        count("*").alias("stored_rows"),
        count_if(isnull("directory_label")).alias("unlabelled_rows"),
        stable_sum(cost_expr, decimals=2).alias("stored_cost"),
    )
    return metrics.first().asDict()
