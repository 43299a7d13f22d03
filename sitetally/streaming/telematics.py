"""Ingest telematics workbooks as they arrive and maintain running totals per vehicle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct
from pyspark.sql.streaming import StreamingQuery

from sitetally.functions.numbers import round_double, sum_columns, unrounded_sums
from sitetally.operators.joins import Salt, lookup
from sitetally.operators.sheets import read_sheet
from sitetally.plans.fleet.analysis import filter_named_vehicles
from sitetally.plans.fleet.layouts import TELEMATICS
from sitetally.sinks.folders import Folder
from sitetally.sinks.incremental import Batch, IncrementalTable, by_week
from sitetally.sinks.scratch import materialize
from sitetally.sources.raw import Sources
from sitetally.streaming.feed import Pace, start_stream

_EXPORT_DATE_EXPR = (
    "try_cast(regexp_extract(workbook, '[0-9]{4}-[0-9]{2}-[0-9]{2}', 0) AS date)"
)

_MEASURES = ("mileage", "moving_hours", "fuel_used")


def _merge_vehicle_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("vehicle").agg(
        *sum_columns("workbooks", "reading_rows"), *unrounded_sums(*_MEASURES)
    )


READINGS = IncrementalTable(
    "live_telematics", TELEMATICS.schema, by_week(_EXPORT_DATE_EXPR)
)

# Store unrounded sums so that the totals do not depend on how workbooks were batched.
TOTALS = IncrementalTable(
    "live_vehicle_totals",
    "vehicle string, workbooks bigint, reading_rows bigint, mileage double, moving_hours double, fuel_used double",
    fold=_merge_vehicle_totals,
)


def start(sources: Sources, target: Folder, pace: Pace = Pace()) -> StreamingQuery:
    """Start the telematics stream, skipping workbooks that are already loaded.

    All cells of a workbook must arrive in the same micro-batch.
    """

    def process_batch(cells: DataFrame, batch: Batch) -> None:
        readings = read_sheet(cells, TELEMATICS)
        if READINGS.partitions(target):
            loaded_workbooks = (
                READINGS.read(target, READINGS.partitions_of(cells))
                .select("workbook")
                .distinct()
            )
            readings = lookup(
                readings,
                loaded_workbooks,
                "workbook",
                "left_anti",
                salt=Salt("row_no", keys_in=cells),
            )
        readings = materialize(readings)
        # Write totals first: once the readings are committed, a replay of this batch skips its workbooks as duplicates.
        TOTALS.append(target, _aggregate_by_vehicle(readings), batch)
        READINGS.append(target, readings, batch)

    stream = sources.stream("sheet_cells", pace.files_per_batch).filter(
        col("sheet") == TELEMATICS.sheet
    )
    return start_stream(stream, target, READINGS.name, process_batch, pace)


def vehicle_totals(target: Folder) -> DataFrame:
    return TOTALS.read(target).withColumns(
        {name: round_double(col(name)) for name in _MEASURES}
    )


def _aggregate_by_vehicle(rows: DataFrame) -> DataFrame:
    counts = count_distinct("workbook").alias("workbooks"), count("*").alias(
        "reading_rows"
    )
    return (
        filter_named_vehicles(rows)
        .groupBy("vehicle")
        .agg(*counts, *unrounded_sums(*_MEASURES))
    )
