"""Incrementally pair entries with exits, recomputing the pairs affected by late-arriving events.

Pairs are partitioned by the week of `closed_at`: the exit time or, for an unmatched entry, the
time of the next entry. Entries that are still open go to a separate partition.

Only adjacent events are paired, so new events cannot change a pair closed before the earliest
new event or after the *horizon*, the first `closed_at` after the latest new event. Each micro-batch
uses a file index to find the files covering that time range for each name, recomputes the pairs in
the range with the new events included, and rewrites only the files that contain obsolete rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nvl
from pyspark.sql.streaming import StreamingQuery

from sitetally.functions.numbers import sum_columns
from sitetally.operators.joins import Salt, lookup, union_by_name, prepare_lookup_table
from sitetally.operators.pairing import pair_events
from sitetally.operators.skew import HotKeys
from sitetally.plans.gates.extract import (
    Gates,
    Scope,
    find_hot_badges,
    passes,
    read_holders_with_path,
)
from sitetally.plans.gates.presence import GATES, key_passes_by_name
from sitetally.sinks.folders import Folder
from sitetally.sinks.incremental import FILE, Batch, IncrementalTable, by_week
from sitetally.sinks.index import FileIndex
from sitetally.sinks.scratch import materialize
from sitetally.sources.raw import Sources
from sitetally.streaming.feed import Pace, start_stream

PAIRS = IncrementalTable(
    "live_pairs",
    "first_event_id bigint, exit_event_id bigint, full_name string, entry_time timestamp_ntz, "
    "exit_time timestamp_ntz, closed_at timestamp_ntz",
    by_week("closed_at"),
    cluster_by=("full_name", "closed_at"),
)
PAIRS_NAME_INDEX = FileIndex(PAIRS, "full_name", "closed_at")


def start(
    sources: Sources,
    target: Folder,
    scope: Scope,
    pace: Pace = Pace(),
    gates: Gates = GATES,
) -> StreamingQuery:
    """Start the pairing stream. The person-to-name lookup is loaded once, at startup."""
    names = materialize(
        read_holders_with_path(sources, scope).select("person_id", "full_name")
    )

    def process_batch(events: DataFrame, batch: Batch) -> None:
        update_pairs(
            key_passes_by_name(
                passes(events, sources, scope, gates),
                names,
                find_hot_badges(events, scope),
            ),
            target,
            batch,
        )

    return start_stream(
        sources.stream("gate_events", pace.files_per_batch),
        target,
        PAIRS.name,
        process_batch,
        pace,
    )


def update_pairs(named_passes: DataFrame, target: Folder, batch: Batch) -> None:
    """Merge a batch of gate passes into PAIRS, handling late and duplicate events."""
    if PAIRS.has_applied(target, batch):
        return
    new_events = materialize(
        named_passes.select("full_name", "event_id", "moment", "is_entry")
    )
    if new_events.isEmpty():
        return
    if not PAIRS.pieces(target):
        PAIRS.append(target, pair_events(new_events, "full_name"), batch)
        return

    spans = materialize(
        new_events.groupBy("full_name").agg(
            F.min("moment").alias("since"), F.max("moment").alias("until")
        )
    )
    changes = materialize(
        _compute_pair_changes(
            PAIRS.read_files(target, PAIRS_NAME_INDEX.files_around(target, spans)),
            new_events,
            spans,
        )
    )
    deletes = changes.filter("change < 0")
    inserts = changes.filter("change > 0")

    def apply_changes(existing_pairs: DataFrame) -> DataFrame:
        return union_by_name(
            lookup(
                existing_pairs,
                deletes.select("first_event_id"),
                "first_event_id",
                "left_anti",
            ),
            inserts,
        )

    files_with_deletes = [file for (file,) in deletes.select(FILE).distinct().collect()]
    PAIRS.rewrite(
        target, PAIRS.fragmented(target).union(files_with_deletes), apply_changes, batch
    )


def _compute_pair_changes(
    existing_pairs: DataFrame, new_events: DataFrame, spans: DataFrame
) -> DataFrame:
    """Return the pairs to delete (`change` = -1) and insert (`change` = 1) as a result of `new_events`."""
    salt = Salt(
        "first_event_id",
        HotKeys(union_by_name(existing_pairs, new_events), ["full_name"]),
    )
    candidate_pairs = lookup(
        existing_pairs, spans, "full_name", "inner", salt=salt
    ).filter("closed_at IS NULL OR closed_at >= since")
    candidate_pairs = materialize(candidate_pairs)
    closed_after_span = candidate_pairs.filter("closed_at > until")
    horizons = prepare_lookup_table(
        closed_after_span.groupBy("full_name").agg(F.min("closed_at").alias("horizon"))
    )
    affected_pairs = lookup(candidate_pairs, horizons, "full_name", salt=salt).filter(
        "horizon IS NULL OR closed_at <= horizon"
    )

    recomputed_pairs = pair_events(
        _unpivot_pairs_to_events(affected_pairs).unionByName(new_events), "full_name"
    )
    # A trailing entry in the recomputed range is not open: it is closed by the entry of the first unaffected pair.
    updated_pairs = lookup(
        recomputed_pairs, horizons, "full_name", salt=salt
    ).withColumn("closed_at", nvl("closed_at", "horizon"))
    changes = union_by_name(
        updated_pairs.withColumn("change", lit(1)),
        affected_pairs.withColumn("change", lit(-1)),
    )
    return (
        changes.groupBy(*recomputed_pairs.columns)
        .agg(*sum_columns("change"), F.max(FILE).alias(FILE))
        .filter("change != 0")
    )


def _unpivot_pairs_to_events(pairs: DataFrame) -> DataFrame:
    stack_expr = (
        "stack(2, first_event_id, entry_time, true, exit_event_id, exit_time, false)"
    )
    return pairs.selectExpr(
        "full_name", f"{stack_expr} AS (event_id, moment, is_entry)"
    ).filter("moment IS NOT NULL")
