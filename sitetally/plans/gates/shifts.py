"""Shift days: one row per person, shift and day, with the latest entry and the latest exit."""

from collections.abc import Sequence
from datetime import datetime
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    floor,
    isnotnull,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from sitetally.functions.times import DAY_S, hours_minutes, seconds_between, wall_clock
from sitetally.operators.joins import lookup, union_by_name
from sitetally.plans.gates.extract import (
    UNKNOWN,
    Gates,
    Scope,
    is_entry,
    passes,
    people,
)
from sitetally.plans.gates.marks import DAY_FLAG_PARTITION, day_flag, missing_side
from sitetally.sinks.folders import Folder
from sitetally.sinks.incremental import Batch, IncrementalTable, by_week
from sitetally.sinks.scratch import materialize
from sitetally.sinks.tables import Table
from sitetally.sources.raw import Sources

GATES = Gates(system="abroad")

MORNING, EVENING = "Morning", "Evening"

# Latest entry hour and earliest exit hour assigned to the morning shift, both inclusive.
_LAST_MORNING_ENTRY_HOUR = 16
_FIRST_MORNING_EXIT_HOUR = 10

# Duration placeholder ("no data") for a day with a missing entry or exit.
_NO_DURATION = "нет данных"

# Composite person key: badges that match on all these columns are treated as one person.
_PERSON_COLUMNS = ["full_name", "outstaff", "position_name", "function_name", "path"]
_SHIFT_KEY = ["shift", "shift_date"]
_TIME_COLUMNS = ["entry_time", "exit_time"]

_BASE_SCHEMA = (
    "full_name string, outstaff string, position_name string, function_name string, path string, shift string, "
    "shift_date date, entry_time timestamp_ntz, exit_time timestamp_ntz, error string"
)
SHIFT_DAYS = Table(
    "shift_days",
    f"{_BASE_SCHEMA}, duration string, day_flag string, average_hour int",
    DAY_FLAG_PARTITION,
)
MERGED_SHIFT_DAYS = IncrementalTable(
    "shift_days_merged",
    f"{_BASE_SCHEMA}, first_batch int, last_batch int",
    by_week("shift_date"),
)


def shift_columns() -> dict[str, Column]:
    """Derive `shift` and `shift_date` for a pass. Evening shift exits occur the morning after the shift date."""
    hour = F.hour("moment")
    event_date = col("moment").cast("date")
    is_morning = when(is_entry(), hour <= _LAST_MORNING_ENTRY_HOUR).otherwise(
        hour >= _FIRST_MORNING_EXIT_HOUR
    )
    return {
        "shift": when(is_morning, MORNING).otherwise(EVENING),
        "shift_date": when(is_morning | is_entry(), event_date).otherwise(
            date_sub(event_date, 1)
        ),
    }


def shift_days(passes_df: DataFrame, people_df: DataFrame) -> DataFrame:
    """Build the SHIFT_DAYS rows for the people in `people_df`.

    "Yesterday" is the day before the latest shift date. `average_hour` is the mean of all
    durations, rounded half to even to whole hours.
    """
    by_badge = materialize(
        _aggregate_by_badge(passes_df, _flag_shared_attributes(people_df))
    )
    # Rows for people with one badge are already final. Only the rest are reshuffled with their string columns.
    single_badge_days = by_badge.filter("NOT shared").select(
        *_PERSON_COLUMNS, *_SHIFT_KEY, *_TIME_COLUMNS, missing_side().alias("error")
    )
    days = union_by_name(single_badge_days, _by_person(by_badge.filter("shared")))
    seconds = pmod(seconds_between(col("entry_time"), col("exit_time")), lit(DAY_S))
    latest_date, total_minutes, complete_count = days.agg(
        F.max("shift_date"), F.sum(floor(seconds / 60)), F.count(seconds)
    ).first()
    derived_columns = {
        "duration": coalesce(hours_minutes(seconds), lit(_NO_DURATION)),
        "day_flag": day_flag(col("shift_date"), lit(latest_date)),
        "average_hour": lit(
            round(Fraction(total_minutes, 60 * complete_count))
            if complete_count
            else None
        ).cast("int"),
    }
    return days.withColumns(derived_columns)


def read_shift_days(
    sources: Sources,
    scope: Scope,
    gates: Gates = GATES,
    people_df: DataFrame | None = None,
) -> DataFrame:
    """Build shift days from the raw events at `gates`. Pass `people_df` to reuse an existing result of `people`."""
    people_df = people(sources, scope) if people_df is None else people_df
    return shift_days(
        passes(sources.read("gate_events"), sources, scope, gates), people_df
    )


def refresh_shift_days(
    sources: Sources,
    target: Folder,
    scope: Scope,
    gates: Gates = GATES,
    people_df: DataFrame | None = None,
) -> None:
    SHIFT_DAYS.replace(target, read_shift_days(sources, scope, gates, people_df))


def merge_arrivals(
    sources: Sources,
    target: Folder,
    scope: Scope,
    cutoffs: Sequence[datetime],
    gates: Gates = GATES,
) -> None:
    """Upsert events into MERGED_SHIFT_DAYS by ingestion time, instead of reloading the whole scope.

    `cutoffs` must be ascending. Batch n contains the events loaded from the previous cutoff up to, but
    excluding, the n-th. Each batch is recorded with a checksum of its events and skipped only if that is
    unchanged. A cutoff may therefore be in the future: its batch is re-merged idempotently when more events arrive.
    """
    events = sources.read("gate_events")
    elapsed_cutoffs = F.filter(
        array(*map(wall_clock, cutoffs)), lambda cutoff: cutoff <= col("loaded_at")
    )
    batch_stats = (
        events.groupBy(size(elapsed_cutoffs) + 1)
        .agg(F.count("*"), F.sum(F.hash("event_id")))
        .collect()
    )
    checksums = {
        batch: f"{count} rows, checksum {checksum}"
        for batch, count, checksum in batch_stats
    }

    passes_df = passes(events, sources, scope, gates)
    people_df = people(sources, scope)
    batch_range_aggs = (
        F.min("first_batch").alias("first_batch"),
        F.max("last_batch").alias("last_batch"),
    )
    for batch_number, (start, end) in enumerate(pairwise([datetime.min, *cutoffs]), 1):
        batch = Batch(
            f"loaded from {start} to {end}: {checksums.get(batch_number, 'no rows')}"
        )
        if MERGED_SHIFT_DAYS.has_applied(target, batch):
            continue
        batch_passes = passes_df.filter(
            (col("loaded_at") >= wall_clock(start))
            & (col("loaded_at") < wall_clock(end))
        )
        audit_columns = {
            "error": missing_side(),
            "first_batch": lit(batch_number),
            "last_batch": lit(batch_number),
        }
        days = materialize(_aggregate_by_badge(batch_passes, people_df)).withColumns(
            audit_columns
        )
        MERGED_SHIFT_DAYS.merge(
            target,
            days,
            lambda combined_df: _by_person(combined_df, *batch_range_aggs),
            batch,
        )


def _flag_shared_attributes(people_df: DataFrame) -> DataFrame:
    """Add `shared`, which is false only if no other badge has the same attributes.

    Attributes are compared by hash. A collision causes an unnecessary aggregation but never merges different people.
    """
    hashed_df = people_df.fillna(UNKNOWN, _PERSON_COLUMNS).withColumn(
        "likeness", xxhash64(*_PERSON_COLUMNS)
    )
    duplicate_hashes = (
        hashed_df.groupBy("likeness")
        .agg(F.count("*").alias("badges"))
        .filter("badges > 1")
    )
    return lookup(hashed_df, duplicate_hashes, "likeness").select(
        "person_id", *_PERSON_COLUMNS, isnotnull("badges").alias("shared")
    )


def _aggregate_by_badge(passes_df: DataFrame, people_df: DataFrame) -> DataFrame:
    """Aggregate passes into shift days per badge. Aggregating before the join removes duplicates and hot-key skew."""
    event_time = col("moment")
    time_columns = {
        "entry_time": when(is_entry(), event_time),
        "exit_time": when(~is_entry(), event_time),
    }
    days = (
        passes_df.withColumns(shift_columns() | time_columns)
        .groupBy("person_id", *_SHIFT_KEY)
        .agg(*_latest_time_aggs())
    )
    return lookup(
        days, people_df.fillna(UNKNOWN, _PERSON_COLUMNS), "person_id", "inner"
    )


def _by_person(days: DataFrame, *also: Column) -> DataFrame:
    return (
        days.groupBy(*_PERSON_COLUMNS, *_SHIFT_KEY)
        .agg(*_latest_time_aggs(), *also)
        .withColumn("error", missing_side())
    )


def _latest_time_aggs() -> list[Column]:
    return [F.max(column).alias(column) for column in _TIME_COLUMNS]
