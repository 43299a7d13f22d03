"""Run streaming queries through foreachBatch with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sitetally.sinks.folders import Folder
from sitetally.sinks.incremental import Batch
from sitetally.sinks.scratch import scratch_scope


@dataclass(frozen=True)
class Pace:
    """Trigger settings. Without an `interval`, such as '5 minutes', the stream processes the available files and stops."""

    interval: str | None = None
    files_per_batch: int | None = None


def start_stream(
    stream: DataFrame,
    target: Folder,
    name: str,
    process_batch: Callable[[DataFrame, Batch], None],
    trigger_options: Pace,
) -> StreamingQuery:
    """Start or resume the stream checkpointed at `checkpoints/NAME` under `target`.

    On restart, Spark replays the last micro-batch with the same batch ID, so tables that have
    already committed it can skip it. Batches are also keyed by the checkpoint's query ID, so
    batch IDs from a new checkpoint do not collide with those from an old one.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, Batch(f"{name} {query_id}", batch_id))

    trigger = (
        {"processingTime": trigger_options.interval}
        if trigger_options.interval
        else {"availableNow": True}
    )
    checkpoint = target / "checkpoints" / name
    return (
        stream.writeStream.foreachBatch(on_batch)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint.path)
    )
