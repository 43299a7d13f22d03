"""Test that multi-stage operators return the same results after shuffle files are lost."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession

from sitetally.llm import queries
from sitetally.llm.spelling import count_words, group_spellings
from tests.support import collect_sorted_rows


@contextmanager
def losing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by unregistering each shuffle's map output once, then assert that a stage was rerun."""
    tracker = spark._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()
    lost_shuffles = {}
    shuffle_statuses = tracker.shuffleStatuses()
    shuffle_ids = shuffle_statuses.keySet()
    preexisting_ids = set(shuffle_ids.mkString(" ").split())

    def unregister_map_outputs() -> None:
        while not stop_event.wait(0.002):
            for shuffle_id in (
                set(shuffle_ids.mkString(" ").split())
                - preexisting_ids
                - set(lost_shuffles)
            ):
                if (
                    status_opt := shuffle_statuses.get(int(shuffle_id))
                ).isDefined() and status_opt.get().findMissingPartitions().isEmpty():
                    lost_shuffles[shuffle_id] = status_opt.get()
                    lost_shuffles[shuffle_id].removeOutputsOnExecutor(
                        spark._jsc.sc().env().executorId()
                    )
                    tracker.incrementEpoch()

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(unregister_map_outputs)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
    assert any(
        status.numAvailableMapOutputs() for status in lost_shuffles.values()
    ), "no stage was run again"


def spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    return group_spellings(count_words(queries.read_table(spark, folder, "documents")))


@pytest.mark.parametrize(
    "query",
    [
        queries.hilbert_shard_assignment,
        queries.packed_pieces,
        queries.trigram_perplexity,
        queries.repeated_substrings,
        queries.predicted_languages,
        queries.jaccard_components,
        queries.source_mix,
        queries.toxicity_scores,
        spelling_groups,
    ],
)
def test_results_are_unchanged_after_shuffle_file_loss(spark, data_dir, query):
    expected = collect_sorted_rows(query(spark, str(data_dir / "sf0.001")))
    with losing_shuffle_files(spark):
        assert collect_sorted_rows(query(spark, str(data_dir / "sf0.001"))) == expected
