"""Test execution properties that have little effect on small data but matter at cluster scale."""

import re
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from sitetally.catalog import QUERIES
from sitetally.operators import hierarchy, pairing
from sitetally.operators.joins import lookup
from sitetally.operators.ordering import assign_range_slices
from sitetally.operators.sheets import read_sheet
from sitetally.operators.skew import HotKeys
from sitetally.plans.fleet.layouts import TELEMATICS
from sitetally.plans.gates import extract
from sitetally.plans.gates.extract import Scope, passes
from sitetally.plans.gates.presence import GATES, read_stays
from sitetally.plans.org.tree import unit_paths
from sitetally.plans.procurement.loads import DELIVERIES, labelled_lines
from sitetally.plans.procurement.mart import MART
from sitetally.plans.procurement.reports import build_report_base
from sitetally.plans.watches.activity import ACTIVITY
from sitetally.plans.watches.reports import low_activity_counts
from sitetally.plans.workforce.morning import run_morning
from sitetally.sinks import scratch
from sitetally.sources.raw import Sources
from sitetally.sources.schemas import SCHEMAS
from tests.support import NO_BROADCAST_CONF, create_df, collect_sorted_rows, settings


@pytest.fixture
def sources(spark, data_dir) -> Sources:
    return Sources(spark, str(data_dir / "sf0.001"))


@pytest.fixture
def plan(spark, capsys):
    def explain_plan(df) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain("formatted")
        return capsys.readouterr().out

    return explain_plan


def extract_labeled_lines(label: str, plan_text: str) -> str:
    return " ".join(re.findall(rf"^{label}: .*$", plan_text, re.MULTILINE))


def test_gate_passes_avoid_shuffle_and_push_down_period_filter(sources, plan):
    plan_text = plan(
        passes(sources.read("gate_events"), sources, Scope.of_year(2025), GATES)
    )
    assert "hashpartitioning" not in plan_text
    assert "GreaterThanOrEqual(moment," in extract_labeled_lines(
        "PushedFilters", plan_text
    )


def test_line_name_lookups_and_labelling_avoid_shuffle(sources, plan):
    assert "hashpartitioning" not in plan(labelled_lines(sources, DELIVERIES))


def test_read_sheet_shuffles_once_and_pushes_down_sheet_filter(sources, plan):
    plan_text = plan(
        read_sheet(sources.read("sheet_cells"), replace(TELEMATICS, stamp=None))
    )
    assert plan_text.count("hashpartitioning") == 1
    assert "EqualTo(sheet,telematics)" in extract_labeled_lines(
        "PushedFilters", plan_text
    )


def test_reports_push_down_period_filters_and_prune_columns(
    spark, sources, target, plan
):
    for table in (MART, ACTIVITY):
        table.replace(target, create_df(spark, [{}], table.schema))
    weekly_plan = plan(
        build_report_base(MART.read(target), sources.read("sheet_cells"), 2025)
    )
    assert "EqualTo(year_label,2025 год)" in extract_labeled_lines(
        "PushedFilters", weekly_plan
    )
    assert "reserve_document" not in extract_labeled_lines("ReadSchema", weekly_plan)
    daily_plan = plan(low_activity_counts(ACTIVITY.read(target), date(2026, 1, 15)))
    assert "GreaterThanOrEqual(dt,2026-01-01)" in extract_labeled_lines(
        "PushedFilters", daily_plan
    )
    assert "full_name" not in extract_labeled_lines("ReadSchema", daily_plan)


@pytest.mark.parametrize(
    ("name", "filters"),
    [
        (
            "month_compare",
            ["EqualTo(provision_year,2025)", "EqualTo(report_period_year,2025)"],
        ),
        (
            "audience_top_items",
            ["EqualTo(provision_year,2025)", "EqualTo(report_period_year,2025)"],
        ),
        (
            "low_activity_list",
            [
                "GreaterThanOrEqual(start_date,2026-01-14",
                "LessThan(assign_time,2026-01-15",
            ],
        ),
        ("low_activity_daily_count", ["GreaterThanOrEqual(start_date,2026-01-01"]),
        ("work_share_trend", ["GreaterThanOrEqual(start_date,2025-12-01"]),
        ("text_timestamp_parse", ["EqualTo(row_no,3)"]),
    ],
)
def test_query_pushes_down_filters(spark, sources, plan, name, filters):
    pushed_filters = extract_labeled_lines(
        "PushedFilters", plan(QUERIES[name](spark, sources.path))
    )
    assert [expected for expected in filters if expected not in pushed_filters] == []


def test_long_paths_are_not_broadcast_despite_small_file_size(spark, plan):
    chain = [
        (0, 0, "Staff"),
        *((unit, unit - 1, "a long name of a section") for unit in range(1, 120)),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        paths_df = unit_paths(
            scratch.materialize(create_df(spark, chain, SCHEMAS["org_units"]))
        )
        joined_df = lookup(
            spark.range(10**6).toDF("unit_id"), scratch.materialize(paths_df), "unit_id"
        )
        assert "BroadcastExchange" not in plan(joined_df)
        fanout_df = (
            spark.range(100)
            .selectExpr("id", "id % 2 AS k")
            .join(
                scratch.materialize(
                    spark.range(2).selectExpr("id AS k", "repeat('x', 9000) AS path")
                ),
                "k",
            )
        )
        assert "BroadcastExchange" not in plan(
            lookup(spark.range(10**6), fanout_df, "id")
        )


def test_ancestor_resolution_avoids_skew_on_wide_single_root_tree(spark, monkeypatch):
    partition_sizes_per_join = []

    def spy_lookup(*args, **kwargs):
        joined_df = lookup(*args, **kwargs)
        partition_sizes_per_join.append(
            [
                size
                for (size,) in collect_sorted_rows(
                    joined_df.groupBy(spark_partition_id()).count(), "count"
                )
            ]
        )
        return joined_df

    monkeypatch.setattr(hierarchy, "lookup", spy_lookup)
    with settings(spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}):
        hierarchy.resolve_ancestors(
            spark.range(40_000).selectExpr("id AS node", "least(id div 2, 1) AS parent")
        )
    assert [sum(sizes) for sizes in partition_sizes_per_join] == [39_999, 39_998, 0, 0]
    assert all(max(sizes) < 10_000 for sizes in partition_sizes_per_join[:2])


def test_gate_pass_pairing_uses_two_shuffles_without_text_columns(
    sources, plan, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        pairing,
        "materialize",
        lambda df: plans.append(plan(df)) or scratch.materialize(df),
    )
    read_stays(sources, Scope.of_year(2025))
    with settings(sources.spark, NO_BROADCAST_CONF):
        read_stays(sources, Scope.of_year(2025))
    assert len(re.findall("(hash|range)partitioning", plans[0])) == 2
    shuffle_inputs = " ".join(re.findall(r"\) Exchange\nInput .*", plans[1]))
    assert "name_id" in shuffle_inputs and not re.search(
        "full_name|path|position_name", shuffle_inputs
    )


@pytest.mark.parametrize("name", ["entry_exit_pairs", "gate_event_extract"])
def test_hot_badge_detection_runs_once_before_any_join(
    spark, sources, plan, monkeypatch, name
):
    detection_plans, original_ways = {}, HotKeys.ways

    def spy_ways(hot_keys, keys):
        detection_plans[hot_keys] = plan(hot_keys._rows)
        return original_ways(hot_keys, keys)

    monkeypatch.setattr(HotKeys, "ways", spy_ways)
    with settings(spark, NO_BROADCAST_CONF):
        QUERIES[name](spark, sources.path)
    (gate_events_plan,) = [
        plan_text
        for plan_text in detection_plans.values()
        if "gate_events" in plan_text
    ]
    assert not re.search("Join|Exchange", gate_events_plan)


def test_each_manual_sheet_is_built_once(spark, sources, plan):
    assert "sheet_cells" not in plan(
        QUERIES["watch_attendance_by_org"](spark, sources.path)
    )


def test_morning_run_resolves_people_once(sources, target, monkeypatch):
    calls = []
    monkeypatch.setattr(
        extract, "unit_paths", lambda *args: calls.append(1) or unit_paths(*args)
    )
    run_morning(
        sources, target, Scope.of_year(2025), date(2026, 1, 1), date(2026, 1, 15)
    )
    assert len(calls) == 1


def test_range_slice_boundaries_are_stable_after_shuffle_file_loss(spark):
    sliced_df = assign_range_slices(
        spark.range(0, 50_000, 1, 5).selectExpr("xxhash64(id) AS n"), ["n"]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        original_rows = sorted(sliced_df.collect())
        spark_env = spark._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert sorted(sliced_df.collect()) == original_rows
    assert len({slice_number for _, slice_number in original_rows}) == 8


def test_scratch_folder_requires_shared_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(spark)
