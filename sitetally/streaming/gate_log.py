"""Streaming ingestion of the gate log: deduplicate events, resolve names and quarantine invalid timestamps."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, when
from pyspark.sql.streaming import StreamingQuery

from sitetally.operators.joins import resolve_names
from sitetally.plans.gates.extract import utc_time
from sitetally.runs import run_concurrently
from sitetally.sinks.folders import Folder
from sitetally.sinks.incremental import Batch, IncrementalTable, by_week
from sitetally.sources.raw import Sources
from sitetally.streaming.feed import Pace, start_stream

_SCHEMA = (
    "event_id bigint, person_id bigint, moment timestamp_ntz, utc_time timestamp_ntz, event_name string, "
    "system_name string, territory_name string, verdict string, loaded_at timestamp_ntz"
)
EVENTS = IncrementalTable("gate_log", _SCHEMA, by_week("loaded_at"))
QUARANTINE = IncrementalTable("gate_log_quarantine", _SCHEMA, by_week("loaded_at"))

_NAME_COLUMN_BY_ID_COLUMN = {
    "transaction_type": "event_name",
    "master_system_id": "system_name",
    "territory_id": "territory_name",
}


def start(sources: Sources, target: Folder, pace: Pace = Pace()) -> StreamingQuery:
    event_time_utc = utc_time()
    verdict = (
        when(event_time_utc.isNull(), "no_time")
        .when(event_time_utc > col("loaded_at"), "clock_ahead")
        .otherwise("ok")
    )
    classified_events = sources.stream("gate_events", pace.files_per_batch).withColumns(
        {"utc_time": event_time_utc, "verdict": verdict}
    )

    def append_new_events(
        table: IncrementalTable, events: DataFrame, batch: Batch
    ) -> None:
        table.append(
            target,
            resolve_names(
                _deduplicate_new_events(events, table, target),
                sources.names(),
                _NAME_COLUMN_BY_ID_COLUMN,
            ),
            batch,
        )

    def process_batch(events: DataFrame, batch: Batch) -> None:
        valid_events = events.filter("verdict = 'ok'")
        invalid_events = events.filter("verdict != 'ok'")
        run_concurrently(
            sources.spark,
            partial(append_new_events, EVENTS, valid_events, batch),
            partial(append_new_events, QUARANTINE, invalid_events, batch),
        )

    return start_stream(classified_events, target, EVENTS.name, process_batch, pace)


def _deduplicate_new_events(
    events: DataFrame, table: IncrementalTable, target: Folder
) -> DataFrame:
    """Deduplicate `events` and drop those already stored in `table`.

    Duplicates are identical rows, so a stored duplicate must be in the same partition. Filtering on
    the ID range then skips most of that partition's files, because IDs increase in arrival order.
    """
    if not table.partitions(target):
        return events.distinct()
    batch_stats = events.agg(
        collect_set(expr(table.partition)), F.min("event_id"), F.max("event_id")
    )
    weeks, min_event_id, max_event_id = batch_stats.first()
    existing_events = table.read(target, weeks).filter(
        col("event_id").between(min_event_id, max_event_id)
    )
    return events.distinct().join(existing_events, "event_id", "left_anti")
