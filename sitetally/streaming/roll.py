"""Track who is currently on site, based on the latest gate pass for each badge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from sitetally.operators.joins import resolve_names
from sitetally.plans.gates.extract import is_entry, utc_time, with_direction
from sitetally.sinks.folders import Folder
from sitetally.sinks.incremental import Batch, IncrementalTable
from sitetally.sources.raw import Sources
from sitetally.streaming.feed import Pace, start_stream


def _get_latest_per_person(sightings: DataFrame) -> DataFrame:
    latest = F.max(
        struct(
            "utc_time", "last_event_id", "last_moment", "territory_name", "is_inside"
        )
    )
    return (
        sightings.groupBy("person_id")
        .agg(latest.alias("latest"))
        .select("person_id", "latest.*")
    )


ROLL_CALL = IncrementalTable(
    "live_roll",
    "person_id bigint, last_event_id bigint, last_moment timestamp_ntz, territory_name string, "
    "is_inside boolean, utc_time timestamp_ntz",
    fold=_get_latest_per_person,
)


def start(sources: Sources, target: Folder, pace: Pace = Pace()) -> StreamingQuery:
    def process_batch(events: DataFrame, batch: Batch) -> None:
        # Drop future-dated events caused by clock skew; one could remain a badge's latest event for years.
        valid_events = events.withColumn("utc_time", utc_time()).filter(
            "person_id IS NOT NULL AND utc_time <= loaded_at"
        )
        presence_updates = (
            resolve_names(
                with_direction(valid_events, sources),
                sources.names(),
                {"territory_id": "territory_name"},
            )
            .withColumnsRenamed({"event_id": "last_event_id", "moment": "last_moment"})
            .withColumn("is_inside", is_entry())
        )
        ROLL_CALL.append(target, presence_updates, batch)

    return start_stream(
        sources.stream("gate_events", pace.files_per_batch),
        target,
        ROLL_CALL.name,
        process_batch,
        pace,
    )
