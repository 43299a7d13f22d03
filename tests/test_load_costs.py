"""Test that the daily loads avoid unnecessary sorts, shuffles and joins on large inputs."""

import re
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from sitetally.operators import pairing, sizes
from sitetally.operators.joins import Salt, lookup
from sitetally.plans.gates import presence, shifts
from sitetally.plans.gates.extract import Gates, Scope
from sitetally.sinks.scratch import materialize
from sitetally.sources.raw import Sources
from tests.support import (
    NO_BROADCAST_CONF,
    create_df,
    collect_sorted_rows,
    settings,
    write_sources,
)

YEAR_SCOPE = Scope.of_year(2025)
ENTRY, EXIT = 1, 2


def march_datetime(day: int, hour: int) -> datetime:
    return datetime(2025, 3, day, hour)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def sources(spark, tmp_path) -> Sources:
    """Build synthetic sources where badges 1 and 2 belong to one person, and 4 and 5 both resolve to Unknown."""
    names = {
        1: ("Lee", "Ann", "B"),
        2: ("Lee", "Ann", "B"),
        3: ("Roe", "Bo", "C"),
        4: (None,) * 3,
        5: ("X", None, ""),
    }
    events = [
        (march_datetime(1, 8), 1, ENTRY),
        (march_datetime(1, 17), 2, EXIT),
        (march_datetime(1, 20), 3, ENTRY),
        (march_datetime(2, 2), 3, EXIT),
        (march_datetime(3, 9), 4, ENTRY),
        (march_datetime(3, 12), 5, EXIT),
    ]
    tables = {
        "ref_entries": [
            (ENTRY, "type", "Normal entry by key"),
            (EXIT, "type", "Normal exit by key"),
        ],
        "org_units": [(0, 0, "Staff"), (1, 0, "North")],
        "badge_holders": [(badge_id, *name, 1) for badge_id, name in names.items()],
        "gate_events": [
            (event_id, ts, 180, badge_id, event_type)
            for event_id, (ts, badge_id, event_type) in enumerate(events)
        ],
    }
    return Sources(spark, write_sources(tmp_path / "sources", **tables))


def test_shift_days_are_reaggregated_only_for_people_with_multiple_badges(
    sources, monkeypatch
):
    captured_dfs = []
    original_by_person = shifts._by_person
    monkeypatch.setattr(
        shifts,
        "_by_person",
        lambda df: captured_dfs.append(df) or original_by_person(df),
    )
    shift_days = collect_sorted_rows(
        shifts.read_shift_days(sources, YEAR_SCOPE, Gates()), "full_name", "duration"
    )
    assert shift_days == [
        ("Lee Ann B", "09:00"),
        ("Roe Bo C", "06:00"),
        ("Unknown", "03:00"),
    ]
    assert [collect_sorted_rows(df, "person_id") for df in captured_dfs] == [
        [(1,), (2,), (4,), (5,)]
    ]


def test_mean_stay_duration_is_computed_without_join(
    spark, sources, target, monkeypatch
):
    dataframe_cls, plans = type(spark.range(0)), []
    original_first = dataframe_cls.first
    monkeypatch.setattr(
        dataframe_cls,
        "first",
        lambda df: plans.append(get_executed_plan(df)) or original_first(df),
    )
    presence.refresh_presence(sources, target, YEAR_SCOPE, date(2025, 3, 2), Gates())
    stored_rows = collect_sorted_rows(
        presence.PRESENCE.read(target), "full_name", "duration", "average_hour"
    )
    assert stored_rows == [
        ("Lee Ann B", "09:00", 5),
        ("Roe Bo C", "02:00", 5),
        ("Roe Bo C", "04:00", 5),
    ]
    assert len(plans) == 1 and "Join" not in plans[0]


def test_mean_duration_matches_output_rows_with_duplicate_badge_holder(sources):
    holders_df = sources.read("badge_holders")
    sources_with_duplicate = replace(
        sources,
        given={"badge_holders": holders_df.union(holders_df.filter("person_id = 3"))},
    )
    presence_df = presence.read_presence(
        sources_with_duplicate, YEAR_SCOPE, date(2025, 3, 2), Gates()
    )
    assert collect_sorted_rows(presence_df, "duration", "average_hour") == [
        (f"0{hours}:00", 4.2) for hours in (2, 2, 4, 4, 9)
    ]


def test_name_id_lookup_does_not_sort_gate_events(spark, sources, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        pairing, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    with settings(spark, NO_BROADCAST_CONF):
        stays_df = presence.read_stays(sources, YEAR_SCOPE, Gates())
        assert re.findall(
            r"(\w+Join) \[_route\S+ person_id", get_executed_plan(captured_dfs[0])
        ) == ["ShuffledHashJoin"]
    assert dict(captured_dfs[0].dtypes)["name_id"] == "bigint"
    assert collect_sorted_rows(
        stays_df, "first_event_id", "exit_event_id", "full_name"
    ) == [(0, 1, "Lee Ann B"), (2, 3, "Roe Bo C")]


@pytest.mark.parametrize(
    ("share_bytes", "join"), [(1 << 20, "ShuffledHashJoin"), (100, "SortMergeJoin")]
)
def test_keyed_lookup_uses_hash_join_only_when_partitions_fit_size_limit(
    spark, monkeypatch, share_bytes, join
):
    monkeypatch.setattr(sizes, "_HASHED_SHARE_BYTES", share_bytes)
    fact_df = spark.range(4000).selectExpr(
        "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN id ELSE 7 END AS k", "id"
    )
    lookup_df = spark.range(1000).selectExpr("nullif(id % 990, 0) AS k", "id AS v")
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = lookup(fact_df, lookup_df, "k", salt=Salt("id"), keyed=True)
        assert join in get_executed_plan(joined_df)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            fact_df.join(lookup_df, "k", "left")
        )


@pytest.mark.parametrize("days", [0, 1, 2, 5])
def test_period_filter_is_exact_for_any_utc_offset(spark, days):
    start = march_datetime(10, 0)
    end = start + timedelta(days=days)
    offsets = (-3000, -1441, -1440, 0, 180, 1440, 1441, 3000)
    events = [
        (start + timedelta(hours=hours), offset)
        for hours in range(-72, 200)
        for offset in offsets
    ]
    events_df = create_df(
        spark,
        [*events, (None, 0), (march_datetime(12, 0), None)],
        "moment timestamp_ntz, utc_offset_min int",
    )
    expected = [
        (ts, offset)
        for ts, offset in events
        if start <= ts + timedelta(minutes=180 - offset) <= end
    ]
    assert collect_sorted_rows(
        events_df.filter(Scope(start, end).covers_event())
    ) == sorted(expected)
