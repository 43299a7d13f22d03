"""Run each stream to completion over a folder of raw tables and return its output from a scratch target."""

from pyspark.sql import DataFrame, SparkSession

from sitetally.plans.gates.extract import Scope
from sitetally.plans.gates.queries import SCOPE
from sitetally.sinks.scratch import create_scratch_folder
from sitetally.sources.raw import Sources
from sitetally.streaming import gate_log, headcount, pairs, roll, telematics, watches
from sitetally.streaming.feed import Pace


def stream_gate_event_ingest(
    spark: SparkSession, source: str, pace: Pace = Pace()
) -> DataFrame:
    """Return the deduplicated gate events from both the event and quarantine tables."""
    target = create_scratch_folder(spark)
    gate_log.start(Sources(spark, source), target, pace).awaitTermination()
    return (
        gate_log.EVENTS.read(target)
        .union(gate_log.QUARANTINE.read(target))
        .drop("loaded_at")
    )


def stream_entry_exit_pairs(
    spark: SparkSession, source: str, pace: Pace = Pace(), scope: Scope = SCOPE
) -> DataFrame:
    """Return the entry/exit pairs after all late-arriving events have been applied."""
    target = create_scratch_folder(spark)
    pairs.start(Sources(spark, source), target, scope, pace).awaitTermination()
    return pairs.PAIRS.read(target).drop("closed_at")


def stream_people_inside(
    spark: SparkSession, source: str, pace: Pace = Pace()
) -> DataFrame:
    """Return the latest gate pass for each badge and whether it was an entry."""
    target = create_scratch_folder(spark)
    roll.start(Sources(spark, source), target, pace).awaitTermination()
    return roll.ROLL_CALL.read(target).drop("utc_time")


def stream_site_headcount(
    spark: SparkSession, source: str, pace: Pace = Pace(), scope: Scope = SCOPE
) -> DataFrame:
    """Return the entry count and distinct headcount per site, day and shift."""
    target = create_scratch_folder(spark)
    headcount.start(Sources(spark, source), target, scope, pace).awaitTermination()
    return headcount.HEADCOUNT.read(target)


def stream_watch_activity(
    spark: SparkSession, source: str, pace: Pace = Pace()
) -> DataFrame:
    """Return each watch assignment with its final activity times, shares and low-activity flag."""
    target = create_scratch_folder(spark)
    watches.start(Sources(spark, source), target, pace).awaitTermination()
    return watches.ACTIVITY.read(target)


def stream_telematics_workbooks(
    spark: SparkSession, source: str, pace: Pace = Pace()
) -> DataFrame:
    """Return total mileage, moving hours and fuel used per vehicle across all workbooks."""
    target = create_scratch_folder(spark)
    telematics.start(Sources(spark, source), target, pace).awaitTermination()
    return telematics.vehicle_totals(target)
