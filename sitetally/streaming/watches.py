"""Streaming join of watch assignments and counter readings, which may arrive in either order."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sitetally.operators.joins import Salt, union_by_name
from sitetally.plans.watches.activity import (
    correct_readings,
    aggregate_daily_counters,
    is_low_activity,
    with_activity,
)
from sitetally.sinks.folders import Folder
from sitetally.sinks.incremental import Batch, IncrementalTable, by_day
from sitetally.sources.raw import Sources
from sitetally.streaming.feed import Pace, start_stream

# Running maximum of each counter per employee and day, including days whose assignment has not arrived yet.
COUNTERS = IncrementalTable(
    "live_watch_counters",
    "employee_id bigint, dt date, break_s bigint, move_s bigint, work_s bigint",
    by_day("dt"),
)

ACTIVITY = IncrementalTable(
    "live_watch_activity",
    "employee_id bigint, assign_time timestamp_ntz, break_s bigint, move_s bigint, work_s bigint, "
    "break_pct int, move_pct int, work_pct int, low_activity boolean",
    by_day("assign_time"),
)


def start(sources: Sources, target: Folder, pace: Pace = Pace()) -> StreamingQuery:
    """Start the watch activity query. Both sources are unioned into one stream to share a single checkpoint."""
    assignments_df = _select_assignments(
        sources.stream("watch_assignments", pace.files_per_batch)
    )
    readings_df = correct_readings(
        sources.stream("watch_readings", pace.files_per_batch)
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        partitions = COUNTERS.partitions_of(batch_df)
        updates_df = batch_df.filter("assign_time IS NULL").drop("assign_time")
        COUNTERS.rewrite(
            target,
            partitions,
            lambda df: aggregate_daily_counters(df.unionByName(updates_df)),
            batch,
        )

        def recompute_activity(existing_df: DataFrame) -> DataFrame:
            merged_df = _select_assignments(existing_df).union(
                _select_assignments(batch_df)
            )
            activity_df = with_activity(
                merged_df.distinct(),
                COUNTERS.read(target, partitions),
                Salt("assign_time", keys_in=merged_df),
            )
            return activity_df.withColumn("low_activity", is_low_activity())

        ACTIVITY.rewrite(target, partitions, recompute_activity, batch)

    return start_stream(
        union_by_name(assignments_df, readings_df),
        target,
        ACTIVITY.name,
        process_batch,
        pace,
    )


def _select_assignments(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "employee_id", "assign_time", "date(assign_time) AS dt"
    ).dropna()
