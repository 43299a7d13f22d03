from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sitetally.sinks import incremental
from sitetally.sinks.incremental import Batch, IncrementalTable, by_week
from sitetally.sinks.reports import (
    publish_report,
    read_report,
    get_current_report_folder,
)
from sitetally.sinks.scratch import materialize, create_scratch_folder, scratch_scope
from sitetally.sinks.tables import RowCountMismatch, SchemaMismatch, Table
from sitetally.sinks.versions import Versions
from tests.support import create_df, collect_sorted_rows

NUMBERS = Table("numbers", "id bigint")
DAILY = IncrementalTable("daily", "day date, n bigint", by_week("day"))
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
NEXT_MONDAY = date(2025, 3, 10)

# Synthetic strings that are easily corrupted by incorrect quoting, escaping, trimming or encoding.
EDGE_CASE_STRINGS = [
    "",
    " ",
    " a ",
    'say "x"',
    '"',
    "a,b",
    "back\\slash\\",
    "l1\nl2",
    "l1\r\nl2",
    "\r",
    "#x",
    "None",
    "ёж 🦔",
]


def add_up(rows):
    return rows.groupBy("day").agg(F.sum("n").alias("n"))


def test_missing_table_raises_and_new_table_is_empty(target):
    with pytest.raises(FileNotFoundError):
        NUMBERS.read(target)
    NUMBERS.create_if_missing(target)
    assert NUMBERS.read(target).dtypes == [("id", "bigint")]
    assert NUMBERS.read(target).isEmpty()


def test_full_refresh_replaces_all_rows_and_assigns_unique_ids(spark, target):
    NUMBERS.replace(target, spark.range(5))
    previous_snapshot_df = NUMBERS.read(target)
    NUMBERS.replace(target, spark.range(100, 200, 1, 7), source_rows=100)
    NUMBERS.create_if_missing(target)
    assert collect_sorted_rows(NUMBERS.read(target)) == [(n,) for n in range(100, 200)]
    assert (
        NUMBERS.read(target, with_ids=True).select("row_id").distinct().count() == 100
    )
    assert (
        NUMBERS.manifest(target).items()
        >= {"source_rows": 100, "stored_rows": 100}.items()
    )
    assert previous_snapshot_df.count() == 5


def test_failed_refresh_preserves_existing_data(spark, target):
    NUMBERS.replace(target, spark.range(2))
    with pytest.raises(PySparkException):
        NUMBERS.replace(
            target,
            spark.range(0, 80, 1, 4).selectExpr(
                "if(id = 79, raise_error('stop'), id) AS id"
            ),
        )
    with pytest.raises(RowCountMismatch):
        NUMBERS.replace(target, spark.range(9), source_rows=10)
    with pytest.raises(SchemaMismatch, match="id is string, not bigint"):
        NUMBERS.replace(target, spark.range(9).selectExpr("string(id) AS id"))
    assert collect_sorted_rows(NUMBERS.read(target)) == [(0,), (1,)]


def test_manifest_log_returns_latest_version_after_each_publish(target):
    manifest_log = Versions(target)
    for version in range(18):
        manifest_log.publish({}, manifest_log.latest())
        assert manifest_log.latest() == {"version": version}


def test_second_publish_from_same_base_version_is_rejected(target):
    manifest_log = Versions(target)
    manifest_log.publish({"by": "first"}, None)
    with pytest.raises(FileExistsError):
        manifest_log.publish({"by": "second"}, None)
    assert manifest_log.latest()["by"] == "first"


def test_csv_table_round_trips_edge_case_strings(spark, target):
    table = Table("texts", "a string, n int, b string", file_format="csv")
    df = create_df(
        spark,
        [(text, n, text) for n, text in enumerate([*EDGE_CASE_STRINGS, "x" * 100_000])],
        table.schema,
    )
    table.replace(target, df)
    assert collect_sorted_rows(table.read(target)) == collect_sorted_rows(df)


def test_merge_rewrites_only_affected_partitions(spark, target):
    DAILY.merge(
        target,
        create_df(spark, [(MONDAY, 1), (NEXT_MONDAY, 1), (None, 1)], DAILY.schema),
        add_up,
        Batch("f", 0),
    )
    unaffected_files = DAILY.read(target, ["2025-03-10"]).inputFiles()
    DAILY.merge(
        target,
        create_df(spark, [(MONDAY, 5), (TUESDAY, 2), (None, 3)], DAILY.schema),
        add_up,
        Batch("f", 1),
    )
    assert collect_sorted_rows(DAILY.read(target)) == [
        (None, 4),
        (MONDAY, 6),
        (TUESDAY, 2),
        (NEXT_MONDAY, 1),
    ]
    assert DAILY.read(target, ["2025-03-10"]).inputFiles() == unaffected_files


def test_batch_writes_are_idempotent(spark, target):
    df = create_df(spark, [(MONDAY, 1)], DAILY.schema)
    for batch in (
        Batch("f", 0),
        Batch("f", 1),
        Batch("f", 1),
        Batch("f", 0),
        Batch("other", 0),
    ):
        DAILY.merge(target, df, add_up, batch)
    DAILY.append(target, df, Batch("f", 1))
    assert collect_sorted_rows(DAILY.read(target)) == [(MONDAY, 3)]
    assert DAILY.applied_batches(target) == {"f": 1, "other": 0}


def test_fragmented_partition_is_compacted_once_inactive(spark, target, monkeypatch):
    monkeypatch.setattr(incremental, "_MANY_PIECES", 3)
    file_counts = []
    for batch_id, day in enumerate([MONDAY] * 4 + [NEXT_MONDAY] * 2):
        DAILY.append(
            target,
            create_df(spark, [(day, batch_id)], DAILY.schema),
            Batch("f", batch_id),
        )
        file_counts.append(len(DAILY.read(target, ["2025-03-03"]).inputFiles()))
    assert file_counts == [1, 2, 3, 4, 4, 1]
    assert collect_sorted_rows(DAILY.read(target), "n") == [(n,) for n in range(6)]


def test_aggregating_table_is_compacted_while_receiving_appends(
    spark, target, monkeypatch
):
    monkeypatch.setattr(incremental, "_MANY_PIECES", 3)
    totals_table = IncrementalTable("totals", DAILY.schema, fold=add_up)
    file_counts = []
    for batch_id in range(5):
        totals_table.append(
            target,
            create_df(spark, [(MONDAY, 1), (MONDAY, 1)], DAILY.schema),
            Batch("f", batch_id),
        )
        file_counts.append(len(totals_table.read(target).inputFiles()))
    assert file_counts == [1, 2, 3, 1, 2] and collect_sorted_rows(
        totals_table.read(target)
    ) == [(MONDAY, 10)]


def test_partitioned_table_reads_only_requested_partitions(spark, target):
    table = Table("weekly", DAILY.schema, by_week("day"))
    table.replace(
        target,
        df := create_df(
            spark, [(MONDAY, 1), (NEXT_MONDAY, 2), (None, 3)], DAILY.schema
        ),
    )
    assert collect_sorted_rows(table.read(target)) == collect_sorted_rows(df)
    assert collect_sorted_rows(table.read(target, ["2025-03-10", "2030-01-07"])) == [
        (NEXT_MONDAY, 2)
    ]
    assert table.read(target, ["2030-01-07"]).isEmpty()


def test_superseded_folders_exclude_those_still_in_use(spark, target):
    manifest_log = Versions(target / DAILY.name)
    assert manifest_log.superseded() == []
    DAILY.merge(
        target, create_df(spark, [(MONDAY, 1), (NEXT_MONDAY, 1)], DAILY.schema), add_up
    )
    (replaced_file,) = DAILY.read(target, ["2025-03-03"]).inputFiles()
    DAILY.merge(target, create_df(spark, [(MONDAY, 1)], DAILY.schema), add_up)
    assert manifest_log.superseded() == [
        str(Path(replaced_file.removeprefix("file://")).parent)
    ]


def test_report_preserves_types_and_rerun_replaces_all_datasets(spark, target):
    schema = "s string, x double, n bigint, day date, at timestamp_ntz, b boolean"
    values = [
        (text, 0.1 + 0.2, 2**62 + 1, MONDAY, datetime(2025, 3, 9, 2, 30, 0, 7), True)
        for text in EDGE_CASE_STRINGS
    ]
    df = create_df(spark, [*values, {}], schema)
    publish_report(target, {"old": spark.range(3)})
    publish_report(target, {"full": df, "empty": df.limit(0)})
    assert read_report(target, "full").dtypes == df.dtypes
    assert collect_sorted_rows(read_report(target, "full")) == collect_sorted_rows(df)
    assert read_report(target, "empty").isEmpty()
    assert "dataset=old" not in get_current_report_folder(target).names()


def test_report_files_are_sorted_by_available_sort_columns(spark, target):
    publish_report(
        target, {"months": spark.range(12, 0, -1, 1)}, order=["absent", "id"]
    )
    (part_file,) = Path(get_current_report_folder(target).path).glob(
        "dataset=months/part-*"
    )
    assert part_file.read_text().split() == [
        f'{{"id":{month}}}' for month in range(1, 13)
    ]


def test_split_report_writes_separate_folder_per_recipient(spark, target):
    recipients = ["north", "North", "../a/b", "", "ж" * 300, "007", "7"]
    df = create_df(spark, [(recipient,) for recipient in recipients], "site string")
    publish_report(target, {"one": df, "two": df}, split_by="site")
    folders = list(Path(get_current_report_folder(target).path).glob("reader=*"))
    assert len(folders) == len(recipients)
    assert all(
        len({part_file.read_text() for part_file in folder.glob("dataset=*/part-*")})
        == 1
        for folder in folders
    )
    assert collect_sorted_rows(read_report(target, "two")) == collect_sorted_rows(df)


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_folders(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_folder = create_scratch_folder(spark)
        scoped_folder.write_text("note", "x")
    assert scoped_folder.path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert not scoped_folder.exists()
    assert unscoped_df.count() == 3
