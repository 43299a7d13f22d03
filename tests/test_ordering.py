import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc, row_number, zeroifnull

from sitetally.operators.ordering import (
    SLICE_COLUMN,
    assign_range_slices,
    number_rows,
    top_n_per_group,
    with_prefix_sums,
)
from sitetally.operators.pairing import pair_events
from tests.support import NO_BROADCAST_CONF, create_df, collect_sorted_rows, settings

EVENTS_SCHEMA = "person string, moment timestamp_ntz, event_id bigint, is_entry boolean, note string"


@pytest.fixture(autouse=True)
def many_slices(spark):
    with settings(spark, NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "23"}):
        yield


@pytest.fixture
def grouped(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot"] * 6 + ["a", "b", "я", None]), n, rng.choice([None, -1, 5]))
        for n in range(900)
    ]
    rng.shuffle(rows)
    return create_df(spark, rows, "g string, n int, v int")


def generate_random_events(seed: int, count: int, seconds: int) -> list[tuple]:
    rng = random.Random(seed)
    people = ["shared"] * 12 + [f"p{n}" for n in range(12)]
    start = datetime(2025, 5, 1)
    return [
        (
            rng.choice(people),
            start + timedelta(seconds=rng.randrange(seconds)),
            n,
            rng.random() < 0.5,
            rng.choice([None, f"n{n}"]),
        )
        for n in rng.sample(range(count), count)
    ]


def reference_pairs(events: list[tuple]) -> list[tuple]:
    pairs = []
    for person, person_events in groupby(
        sorted(events, key=lambda event: event[:3]), lambda event: event[0]
    ):
        queue = list(person_events)
        while queue:
            _, event_ts, event_id, is_entry, note = queue.pop(0)
            if not is_entry:
                pairs.append(
                    (event_id, event_id, person, note, None, event_ts, event_ts)
                )
            elif queue and not queue[0][3]:
                _, exit_ts, exit_id, _, exit_note = queue.pop(0)
                pairs.append(
                    (
                        event_id,
                        exit_id,
                        person,
                        note or exit_note,
                        event_ts,
                        exit_ts,
                        exit_ts,
                    )
                )
            else:
                pairs.append(
                    (
                        event_id,
                        None,
                        person,
                        note,
                        event_ts,
                        None,
                        queue[0][1] if queue else None,
                    )
                )
    return sorted(pairs)


def test_hot_key_is_split_across_slices_even_with_identical_timestamps(spark):
    sliced_df = assign_range_slices(
        create_df(spark, generate_random_events(0, 2300, seconds=1), EVENTS_SCHEMA),
        ["person", "moment", "event_id"],
    )
    assert max(
        collect_sorted_rows(sliced_df.groupBy(SLICE_COLUMN).count(), "count")
    ) < (200,)


@pytest.mark.parametrize(
    ("count", "seconds"), [(2000, 10**6), (2000, 1), (30, 10), (1, 1), (0, 1)]
)
def test_pair_events_matches_sequential_reference(spark, count, seconds):
    events = generate_random_events(count, count, seconds)
    with_duplicates_df = create_df(spark, events + events[::3], EVENTS_SCHEMA)
    assert collect_sorted_rows(
        pair_events(with_duplicates_df, "person", ["note"])
    ) == reference_pairs(events)


def test_number_rows_matches_window_row_number(grouped):
    expected_df = grouped.withColumn(
        "at", row_number().over(Window.partitionBy("g").orderBy(desc("n")))
    )
    assert collect_sorted_rows(
        number_rows(grouped, "at", [desc("n")], within=["g"])
    ) == collect_sorted_rows(expected_df)


def test_number_rows_assigns_consecutive_numbers_to_ties(grouped):
    numbered_rows = collect_sorted_rows(
        number_rows(grouped, "at", [asc_nulls_last("v")], start=0), "at", "v"
    )
    values = sorted(
        (v for (v,) in collect_sorted_rows(grouped, "v")), key=lambda v: (v is None, v)
    )
    assert numbered_rows == list(enumerate(values))


def test_number_rows_handles_empty_input(grouped):
    assert collect_sorted_rows(number_rows(grouped.limit(0), "at", ["n"])) == []


def test_prefix_sums_match_window_sum(grouped):
    preceding_window = (
        Window.partitionBy("g").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = grouped.withColumn(
        "so_far", zeroifnull(F.sum("v").over(preceding_window))
    )
    assert collect_sorted_rows(
        with_prefix_sums(grouped, {"so_far": "v"}, ["n"], ["g"])
    ) == collect_sorted_rows(expected_df)


def test_top_n_per_group_applies_partial_limit_before_shuffle(grouped):
    top_df = top_n_per_group(grouped, "at", 2, ["n"], ["g"])
    assert "Partial" in top_df._jdf.queryExecution().executedPlan().toString()
    assert collect_sorted_rows(top_df, "at") == [(1,)] * 5 + [(2,)] * 5
