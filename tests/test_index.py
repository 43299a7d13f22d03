from datetime import datetime

import pytest

from sitetally.sinks import incremental
from sitetally.sinks.incremental import Batch, IncrementalTable, by_month
from sitetally.sinks.index import FileIndex
from sitetally.sinks.versions import Versions
from tests.support import create_df, collect_sorted_rows

VISITS = IncrementalTable(
    "visits", "name string, at timestamp_ntz", by_month("at"), cluster_by=("name",)
)
INDEX = FileIndex(VISITS, "name", "at", buckets=2)


def add(target, batch_id: int, *visits: tuple) -> None:
    rows = [(name, month and datetime(2025, month, 10)) for name, month in visits]
    VISITS.append(
        target, create_df(target.spark, rows, VISITS.schema), Batch("test", batch_id)
    )


def lookup_file_months(
    target, name: str, start_month: int, end_month: int
) -> list[str]:
    lookup_range = name, datetime(2025, start_month, 10), datetime(2025, end_month, 10)
    ranges_df = create_df(
        target.spark,
        [lookup_range],
        "name string, since timestamp_ntz, until timestamp_ntz",
    )
    return sorted(
        file.split("/")[1].removeprefix("part=")[:7]
        for file in INDEX.files_around(target, ranges_df)
    )


@pytest.fixture
def visited(target):
    add(
        target,
        0,
        *(("Bo", month) for month in range(1, 13)),
        ("Ann", 1),
        ("Ann", 3),
        ("Ann", 7),
    )
    add(target, 1, ("Ann", 9), ("Ann", None))
    return target


def test_lookup_returns_files_in_range_and_file_of_next_row(visited):
    assert lookup_file_months(visited, "Ann", 2, 2) == ["2025-03"]
    assert lookup_file_months(visited, "Ann", 3, 7) == ["2025-03", "2025-07", "2025-09"]
    assert lookup_file_months(visited, "Ann", 10, 12) == ["undated"]
    assert lookup_file_months(visited, "Nobody", 1, 12) == []


def test_superseded_file_is_excluded_from_lookups_and_dropped_from_index_on_compaction(
    visited, monkeypatch
):
    INDEX.catch_up(visited)
    (march_file,) = VISITS.pieces(visited, ["2025-03-01"])
    VISITS.rewrite(
        visited, [march_file], lambda stored_df: stored_df.filter("name != 'Ann'")
    )
    assert lookup_file_months(visited, "Ann", 2, 2) == ["2025-07"]
    assert Versions(visited / "visits").superseded() == [
        f"{visited.path}/visits/{march_file}"
    ]

    monkeypatch.setattr(incremental, "_MANY_PIECES", 1)
    VISITS.rewrite(visited, [], lambda empty_df: empty_df)
    INDEX.catch_up(visited)
    assert {
        file for (file,) in collect_sorted_rows(INDEX.entries.read(visited), "file")
    } == set(VISITS.pieces(visited))


def test_lookup_returns_no_files_for_empty_table_or_no_ranges(spark, target):
    assert lookup_file_months(target, "Ann", 1, 12) == []
    add(target, 0, ("Ann", 1))
    assert (
        INDEX.files_around(
            target,
            create_df(
                spark, [], "name string, since timestamp_ntz, until timestamp_ntz"
            ),
        )
        == []
    )
