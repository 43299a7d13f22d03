"""Maintain an exact distinct count of people who entered, per site, day and shift."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.streaming import StreamingQuery

from sitetally.functions.numbers import sum_columns
from sitetally.operators.joins import lookup
from sitetally.plans.gates.extract import (
    Scope,
    is_entry,
    passes,
    read_holders_with_path,
    site_from_path,
)
from sitetally.plans.gates.shifts import shift_columns
from sitetally.sinks.folders import Folder
from sitetally.sinks.incremental import Batch, IncrementalTable, by_day
from sitetally.sinks.scratch import materialize
from sitetally.sources.raw import Sources
from sitetally.streaming.feed import Pace, start_stream

# Distinct counts are not additive, so store the entries and recompute the affected days.
ENTRIES = IncrementalTable(
    "live_entries",
    "shift_date date, shift string, person_id bigint, event_id bigint",
    by_day("shift_date"),
)

HEADCOUNT = IncrementalTable(
    "live_headcount",
    "site string, shift_date date, shift string, entry_count bigint, headcount bigint",
    by_day("shift_date"),
)


def start(
    sources: Sources, target: Folder, scope: Scope, pace: Pace = Pace()
) -> StreamingQuery:
    """Start the headcount stream. The person-to-site lookup is loaded once, at startup."""
    sites = materialize(
        read_holders_with_path(sources, scope).select("person_id", site_from_path())
    )

    def process_batch(events: DataFrame, batch: Batch) -> None:
        entries = (
            passes(events, sources, scope)
            .filter(is_entry())
            .withColumns(shift_columns())
        )
        ENTRIES.append(target, entries, batch)
        affected_days = ENTRIES.last_written(target)
        HEADCOUNT.rewrite(
            target,
            affected_days,
            lambda _: _aggregate_headcount(ENTRIES.read(target, affected_days), sites),
            batch,
        )

    return start_stream(
        sources.stream("gate_events", pace.files_per_batch),
        target,
        HEADCOUNT.name,
        process_batch,
        pace,
    )


def _aggregate_headcount(entries: DataFrame, sites: DataFrame) -> DataFrame:
    entry_counts = entries.groupBy("person_id", "shift_date", "shift").agg(
        count_distinct("event_id").alias("entry_count")
    )
    return (
        lookup(entry_counts, sites, "person_id", "inner")
        .groupBy("site", "shift_date", "shift")
        .agg(*sum_columns("entry_count"), count("*").alias("headcount"))
    )
