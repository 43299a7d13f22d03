import random
from collections import defaultdict
from datetime import datetime, timedelta
from functools import partial
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sitetally.operators.pairing import pair_events
from sitetally.plans.gates.extract import Scope
from sitetally.sinks import incremental
from sitetally.sinks.incremental import Batch, IncrementalTable
from sitetally.sinks.versions import Versions
from sitetally.sources.raw import Sources
from sitetally.sources.schemas import SCHEMAS
from sitetally.statements import build_statement
from sitetally.streaming import gate_log, headcount, pairs, roll, telematics, watches
from sitetally.streaming.feed import Pace
from tests.awkward import generate_edge_case_tables
from tests.support import (
    NO_BROADCAST_CONF,
    create_arrow_table,
    assert_results_equal,
    create_df,
    collect_sorted_rows,
    run_sql,
    settings,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)
YEAR_SCOPE = Scope.of_year(2025)
PASSES_SCHEMA = (
    "full_name string, event_id bigint, moment timestamp_ntz, is_entry boolean"
)


def whole_gate_log(target):
    valid_df = gate_log.EVENTS.read(target).filter("verdict = 'ok'")
    return valid_df.union(gate_log.QUARANTINE.read(target).filter("verdict != 'ok'"))


# Maps each stream name to its start function and output reader.
STREAMS = {
    "stream_gate_event_ingest": (gate_log.start, whole_gate_log),
    "stream_entry_exit_pairs": (
        partial(pairs.start, scope=YEAR_SCOPE),
        pairs.PAIRS.read,
    ),
    "stream_people_inside": (roll.start, roll.ROLL_CALL.read),
    "stream_site_headcount": (
        partial(headcount.start, scope=YEAR_SCOPE),
        headcount.HEADCOUNT.read,
    ),
    "stream_watch_activity": (watches.start, watches.ACTIVITY.read),
    "stream_telematics_workbooks": (telematics.start, telematics.vehicle_totals),
}


def input_batches() -> list[dict[str, list]]:
    """Split the edge-case tables into three batches, with rows in random order and each workbook in a single batch."""
    rng = random.Random(5)
    tables = generate_edge_case_tables(seed=1)
    batches = [dict(tables), {}, {}]
    for name in ("gate_events", "watch_assignments", "watch_readings"):
        rows = rng.sample(tables[name], len(tables[name]))
        for index, batch in enumerate(batches):
            batch[name] = rows[index::3]
    workbooks = sorted({cell[0] for cell in tables["sheet_cells"]})
    for index, batch in enumerate(batches):
        batch["sheet_cells"] = [
            cell for cell in tables["sheet_cells"] if cell[0] in workbooks[index::3]
        ]
    return batches


def write_input_batch(
    source_dir: Path, file_name: str, tables: dict[str, list]
) -> None:
    for name, rows in tables.items():
        table_dir = source_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(rows, SCHEMAS[name]), table_dir / f"{file_name}.parquet"
        )


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_after_late_data_and_mid_batch_failure(
    spark, tmp_path, target, monkeypatch, name
):
    start, read = STREAMS[name]
    source_dir = tmp_path / "source"
    sources = Sources(spark, str(source_dir))
    first_batch, second_batch, third_batch = input_batches()
    write_input_batch(source_dir, "first", first_batch)
    start(sources, target, pace=ONE_FILE_PER_BATCH).awaitTermination()

    def publish_then_fail(manifest_log, content, previous, publish=Versions.publish):
        publish(manifest_log, content, previous)
        raise OSError("made-up outage")

    write_input_batch(source_dir, "second", second_batch)
    write_input_batch(source_dir, "third", third_batch)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up outage"
    ):
        patch.setattr(Versions, "publish", publish_then_fail)
        start(sources, target, pace=ONE_FILE_PER_BATCH).awaitTermination()
    start(sources, target, pace=ONE_FILE_PER_BATCH).awaitTermination()

    expected = run_sql(build_statement(name), source_dir)
    assert_results_equal(read(target).select(*expected.column_names), expected)


@pytest.mark.parametrize("pace", [ONE_FILE_PER_BATCH, Pace()])
def test_redelivered_workbook_is_deduplicated(spark, tmp_path, target, pace):
    cells = [
        ("fleet/d/2025-10-31/t.xlsx", "telematics", 9, column, text)
        for column, text in {3: "Van", 6: "10"}.items()
    ]
    for file_name in ("first", "again"):
        write_input_batch(tmp_path / "source", file_name, {"sheet_cells": cells})
    telematics.start(
        Sources(spark, str(tmp_path / "source")), target, pace
    ).awaitTermination()
    assert collect_sorted_rows(telematics.vehicle_totals(target)) == [
        ("Van", 1, 1, 10.0, 0.0, 0.0)
    ]
    assert telematics.READINGS.read(target).count() == 1


def test_late_event_updates_pair_without_rewriting_earlier_partitions(spark, target):
    def apply_batch(batch_id: int, *events: tuple) -> list[tuple]:
        rows = [
            ("Ann", event_id, datetime(2025, month, 10, hour), direction == "in")
            for event_id, month, hour, direction in events
        ]
        pairs.update_pairs(
            create_df(spark, rows, PASSES_SCHEMA), target, Batch("test", batch_id)
        )
        return collect_sorted_rows(
            pairs.PAIRS.read(target), "first_event_id", "exit_event_id"
        )

    assert apply_batch(0, (1, 1, 8, "in"), (2, 1, 17, "out"), (3, 2, 8, "in")) == [
        (1, 2),
        (3, None),
    ]
    january_files = pairs.PAIRS.read(target, ["2025-01-06"]).inputFiles()
    assert apply_batch(1, (4, 6, 17, "out")) == [(1, 2), (3, 4)]
    assert apply_batch(2, (5, 5, 8, "in"), (4, 6, 17, "out")) == [
        (1, 2),
        (3, None),
        (5, 4),
    ]
    assert apply_batch(3, (6, 4, 17, "out")) == [(1, 2), (3, 6), (5, 4)]
    assert (
        len(january_files) == 1
        and pairs.PAIRS.read(target, ["2025-01-06"]).inputFiles() == january_files
    )


def test_very_late_event_rewrites_only_affected_weekly_partition(spark, target):
    timestamps = [
        datetime(2025, month, 10, hour) for month in range(1, 7) for hour in (8, 17)
    ]
    history = [
        (name, event_id, ts, ts.hour == 8)
        for event_id, (name, ts) in enumerate(product(["Ann", "Bo"], timestamps))
    ]
    pairs.update_pairs(
        create_df(spark, history, PASSES_SCHEMA), target, Batch("test", 0)
    )
    files_before = set(pairs.PAIRS.read(target).inputFiles())
    pairs.update_pairs(
        create_df(
            spark, [("Ann", 99, datetime(2025, 1, 10, 12), False)], PASSES_SCHEMA
        ),
        target,
        Batch("test", 1),
    )
    (replaced_file,) = files_before.difference(pairs.PAIRS.read(target).inputFiles())
    assert "part=2025-01-06" in replaced_file
    january_pairs = collect_sorted_rows(
        pairs.PAIRS.read(target, ["2025-01-06"]), "first_event_id", "exit_event_id"
    )
    assert (
        january_pairs == [(0, 99), (1, 1), (12, 13)]
        and pairs.PAIRS.read(target).count() == 13
    )


def test_late_event_lookup_prunes_files_by_name_and_time(spark, target, monkeypatch):
    day_offsets_by_name = {
        "Ann": [6, 7, 100, 200],
        "Bo": range(0, 300, 7),
        "Cy": [7, 8, 9],
    }
    start = datetime(2025, 1, 1)
    for batch_id, (name, day_offsets) in enumerate(day_offsets_by_name.items()):
        timestamps = [
            start + timedelta(day, hours=hour)
            for day in day_offsets
            for hour in (8, 17)
        ]
        events = [
            (name, 1000 * batch_id + index, ts, ts.hour == 8)
            for index, ts in enumerate(timestamps, 2)
        ]
        pairs.update_pairs(
            create_df(spark, events, PASSES_SCHEMA), target, Batch("test", batch_id)
        )
    pairs.PAIRS_NAME_INDEX.catch_up(target)
    files_and_names = collect_sorted_rows(
        pairs.PAIRS.read_files(target, pairs.PAIRS.pieces(target)), "file", "full_name"
    )
    loaded_files = defaultdict(set)
    original_load = IncrementalTable._load

    def load_spy(table, target, files):
        loaded_files[table.name].update(files)
        return original_load(table, target, files)

    monkeypatch.setattr(IncrementalTable, "_load", load_spy)
    pairs.update_pairs(
        create_df(spark, [("Ann", 1, datetime(2025, 1, 8, 12), False)], PASSES_SCHEMA),
        target,
        Batch("test", 3),
    )
    (file,) = loaded_files["live_pairs"]
    assert {name for path, name in files_and_names if path == file} == {"Ann"} and len(
        dict(files_and_names)
    ) > 40
    assert len({path.split("/")[1] for path in loaded_files["live_pairs_index"]}) == 1
    assert set(dict(files_and_names)).difference(pairs.PAIRS.pieces(target)) == {file}


@pytest.mark.parametrize("overrides", [{}, NO_BROADCAST_CONF])
def test_incremental_pairing_matches_full_recompute(
    spark, target, monkeypatch, overrides
):
    """Each name's events arrive out of order across five batches, with duplicates and many tied timestamps."""
    monkeypatch.setattr(incremental, "_MANY_PIECES", 2)
    rng = random.Random(3)
    timestamps = [datetime(2025, 3, 1) + timedelta(days=2 * step) for step in range(12)]
    events = [
        (f"name {i % 150}", i, rng.choice(timestamps), rng.random() < 0.55)
        for i in range(1200)
    ]
    shuffled_events = rng.sample(events + events[::5], 1440)
    with settings(spark, overrides):
        for i in range(5):
            pairs.update_pairs(
                create_df(spark, shuffled_events[i::5], PASSES_SCHEMA),
                target,
                Batch("test", i),
            )
    assert collect_sorted_rows(pairs.PAIRS.read(target)) == collect_sorted_rows(
        pair_events(create_df(spark, events, PASSES_SCHEMA), "full_name")
    )


def test_small_batch_appends_to_roll_call_without_rewriting_files(
    spark, tmp_path, target
):
    source_dir = tmp_path / "source"
    tables = generate_edge_case_tables(seed=1)
    file_snapshots = []
    for file_name, batch in {
        "all": tables,
        "few": {"gate_events": tables["gate_events"][:20]},
    }.items():
        write_input_batch(source_dir, file_name, batch)
        roll.start(Sources(spark, str(source_dir)), target).awaitTermination()
        file_snapshots.append(set(roll.ROLL_CALL.read(target).inputFiles()))
    assert file_snapshots[0] < file_snapshots[1]
