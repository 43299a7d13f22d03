"""Test job outputs in the target directory, including after failures and reruns."""

import json
from datetime import date, datetime
from functools import partial, reduce
from pathlib import Path

import pytest

from sitetally.operators.joins import union_by_name
from sitetally.plans.fleet import layouts, stock
from sitetally.plans.fleet import loads as fleet
from sitetally.plans.fleet.report import write_daily_report
from sitetally.plans.gates import shifts
from sitetally.plans.gates.extract import Scope
from sitetally.plans.procurement import loads, mart, nightly, reports
from sitetally.plans.refresh.queries import single_load_refresh
from sitetally.plans.workforce.morning import run_morning
from sitetally.runs import RunFailed, RunOptions, run_concurrently
from sitetally.sinks.incremental import IncrementalTable
from sitetally.sinks.reports import read_report, get_current_report_folder
from sitetally.sinks.tables import Table
from sitetally.sinks.versions import Versions
from sitetally.sources.raw import Sources
from sitetally.statements import build_statement
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_results_equal,
    create_df,
    collect_sorted_rows,
    run_sql,
    sheet,
    write_sources,
)

RUN_OPTIONS = RunOptions("tonight", retries=0)


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory) -> Sources:
    return Sources(
        spark,
        write_sources(
            tmp_path_factory.mktemp("source"), **generate_edge_case_tables(seed=2)
        ),
    )


@pytest.fixture
def broken(monkeypatch) -> set[Table]:
    """Patch Table.replace to raise OSError for any table added to the returned set."""
    failing_tables: set[Table] = set()

    def replace_or_fail(table, *args, original_replace=Table.replace, **kwargs):
        if table in failing_tables:
            raise OSError("made-up outage")
        return original_replace(table, *args, **kwargs)

    monkeypatch.setattr(Table, "replace", replace_or_fail)
    return failing_tables


def assert_stored_matches_expected(
    stored_df, query_name: str, sources: Sources
) -> None:
    expected = run_sql(build_statement(query_name), sources.path)
    assert_results_equal(stored_df.select(*expected.column_names), expected)


def get_unfinished_steps(target, job: str) -> dict[str, str]:
    run_record = map(
        json.loads,
        (target / "runs" / job / RUN_OPTIONS.run_id)
        .read_text("record-1.json")
        .splitlines(),
    )
    return {row["step"]: row["status"] for row in run_record if row["status"] != "done"}


def test_procurement_resumes_failed_nightly_run_and_writes_weekly_reports(
    sources, target, broken
):
    broken.add(loads.ORDERS.table)
    with pytest.raises(RunFailed):
        nightly.run_nightly(sources, target, RUN_OPTIONS)
    assert get_unfinished_steps(target, "procurement_nightly") == {
        "plan": "failed",
        "mart": "blocked",
    }
    deliveries_manifest = loads.DELIVERIES.table.manifest(target)
    assert (
        deliveries_manifest["source_rows"] == deliveries_manifest["stored_rows"] == 300
    )

    broken.clear()
    run_record_df = nightly.run_nightly(sources, target, RUN_OPTIONS)
    assert loads.DELIVERIES.table.manifest(target) == deliveries_manifest
    assert_stored_matches_expected(
        run_record_df.withColumnRenamed("step", "target"),
        "procurement_nightly_run",
        sources,
    )
    assert_stored_matches_expected(mart.MART.read(target), "plan_fact_mart", sources)
    incomplete_df = loads.ORDERS.table.read(target).filter(
        "site_name IS NULL OR month_name IS NULL"
    )
    assert (
        collect_sorted_rows(loads.ORDERS.incomplete.read(target), "line_id")
        == collect_sorted_rows(incomplete_df, "line_id")
        != []
    )

    weekly_report = reports.write_weekly_report(sources, target, 2025)
    for name in reports.DATASETS:
        assert_stored_matches_expected(read_report(weekly_report, name), name, sources)

    audience_reports = reports.write_audience_reports(sources, target, 2025)
    audience_groups = collect_sorted_rows(
        read_report(audience_reports, "unit_plan_fact_table"), "audience", "unit_group"
    )
    assert set(audience_groups) == {("all", "One"), ("all", "Two"), ("two", "Two")}
    (audience_dir,) = Path(get_current_report_folder(audience_reports).path).glob(
        "reader=two-*"
    )
    assert {folder.name for folder in audience_dir.glob("dataset=*")} == {
        f"dataset={name}" for name in [*reports.DATASETS, "headline"]
    }
    assert {
        json.loads(line)["audience"]
        for part_file in audience_dir.glob("*/part-*")
        for line in part_file.open()
    } == {"two"}


def test_failed_sheet_load_preserves_existing_table_and_does_not_block_other_loads(
    spark, sources, target, broken
):
    trips_table = fleet.sheet_table(layouts.TRIPS)
    trips_table.replace(
        target, create_df(spark, [{"workbook": "yesterday's"}], trips_table.schema)
    )
    broken.add(trips_table)
    with pytest.raises(RunFailed):
        fleet.run_morning(sources, target, RUN_OPTIONS)
    assert get_unfinished_steps(target, "fleet_morning") == {"trips": "failed"}
    assert collect_sorted_rows(trips_table.read(target), "workbook") == [
        ("yesterday's",)
    ]
    assert_stored_matches_expected(
        fleet.sheet_table(layouts.STOCK).read(target), "stock_sheet_load", sources
    )

    broken.clear()
    fleet.load_sheet(sources, target, layouts.TRIPS)
    assert_stored_matches_expected(trips_table.read(target), "trip_sheet_load", sources)
    quarantine_df, inspection_df = (
        union_by_name(
            *(table_factory(layout).read(target) for layout in layouts.LAYOUTS)
        )
        for table_factory in (fleet.quarantine_table, fleet.inspection_table)
    )
    assert_stored_matches_expected(quarantine_df, "sheet_cast_rejects", sources)
    inspection_columns = ("workbook", "sheet", "missing_headers")
    expected = run_sql(build_statement("sheet_layout_check"), sources.path)
    assert collect_sorted_rows(
        inspection_df, *inspection_columns
    ) == collect_sorted_rows(expected, *inspection_columns)


def test_run_record_is_written_when_source_is_unavailable(spark, tmp_path, target):
    with pytest.raises(RunFailed, match="PATH_NOT_FOUND"):
        fleet.run_morning(
            Sources(spark, str(tmp_path / "nowhere")), target, RUN_OPTIONS
        )
    assert (
        list(get_unfinished_steps(target, "fleet_morning").values()) == ["failed"] * 9
    )
    assert fleet.sheet_table(layouts.STOCK).read(target).isEmpty()


def test_rerun_after_failed_inspection_reads_current_sheets(
    spark, tmp_path, target, broken
):
    def build_service_sheet(workbook: str, **measures: str) -> list[tuple]:
        headers = ["Object", "Item", *(name.replace("_", " ") for name in measures)]
        return sheet(
            workbook, "service", {7: headers, 8: ["Van", "wash", *measures.values()]}
        )

    original_cells = build_service_sheet(
        "a", Amount="120", Net_amount="100", Records="1"
    )
    updated_cells = build_service_sheet(
        "a", Records="1", Amount="120", Net_amount="100"
    )
    updated_cells += build_service_sheet("b", Amount="6", Records="2", Net_amount="5")
    for table_factory in (fleet.inspection_table, fleet.sheet_table):
        broken.add(table_factory(layouts.SERVICE))
        with pytest.raises(RunFailed):
            fleet.run_morning(
                Sources(
                    spark, write_sources(tmp_path / "raw", sheet_cells=original_cells)
                ),
                target,
                RUN_OPTIONS,
            )
        broken.clear()
    assert get_unfinished_steps(target, "fleet_morning") == {"service": "failed"}

    fleet.run_morning(
        Sources(spark, write_sources(tmp_path / "raw", sheet_cells=updated_cells)),
        target,
        RUN_OPTIONS,
    )
    stored_df = fleet.sheet_table(layouts.SERVICE).read(target)
    assert collect_sorted_rows(
        stored_df, "workbook", "amount", "net_amount", "record_count"
    ) == [("a", 120, 100, 1), ("b", 6, 5, 2)]


def test_concurrent_sheet_loads_produce_expected_fleet_report(spark, sources, target):
    run_concurrently(
        spark,
        *(
            partial(fleet.load_sheet, sources, target, layout)
            for layout in layouts.LAYOUTS
        ),
    )
    report = write_daily_report(target)
    assert_stored_matches_expected(
        read_report(report, "headline"), "fleet_daily_report", sources
    )
    for name in (
        "service_cost_by_group",
        "debt_ageing_summary",
        "vehicle_month_usage",
        "stock_balance_check",
        "vehicle_order_summary",
        "trip_sheet_backlog",
    ):
        assert_stored_matches_expected(read_report(report, name), name, sources)


def test_single_load_refresh_applies_per_call_settings(spark, data_dir):
    period_replacements = {
        "2024-12-31 21:00:00": "2024-11-30 21:00:00",
        "2025-12-31 21:00:00": "2026-01-15 21:00:00",
    }
    calls = [
        ("procurement_fact_load", 2, None, {}),
        ("stock_sheet_load", 3, None, {}),
        (
            "shift_day_load",
            4,
            "shift_date",
            period_replacements | {"'abroad'": "'home'"},
        ),
        (
            "presence_load",
            5,
            "work_date",
            period_replacements
            | {"'home'": "'abroad'", "'2025-12-31'": "'2026-01-14'"},
        ),
        ("watch_manual_daily_load", 6, "dt", {"'2026-01-14'": "'2026-01-12'"}),
        ("watch_activity_load", 7, "dt", {}),
    ]
    expected = []
    for name, call_number, date_column, replacements in calls:
        sql = reduce(
            lambda acc, replacement: acc.replace(*replacement),
            replacements.items(),
            build_statement(name),
        )
        columns = run_sql(sql, data_dir / "sf0.001").to_pydict()
        dates = [value for value in columns.get(date_column, []) if value] or [None]
        yesterday_count = (
            columns["day_flag"].count("Yesterday") if "day_flag" in columns else None
        )
        expected.append(
            (
                name,
                call_number,
                len(columns.popitem()[1]),
                min(dates),
                max(dates),
                yesterday_count,
            )
        )
    assert collect_sorted_rows(
        single_load_refresh(spark, str(data_dir / "sf0.001"))
    ) == sorted(expected)


def test_failed_gate_load_does_not_block_watch_reports(sources, target, broken):
    broken.add(shifts.SHIFT_DAYS)
    with pytest.raises(RunFailed):
        run_morning(
            sources,
            target,
            Scope.of_year(2025),
            date(2026, 1, 1),
            date(2026, 1, 15),
            RUN_OPTIONS,
        )
    assert get_unfinished_steps(target, "workforce_morning") == {
        "shift_day_load": "failed",
        "shift_daily_report": "blocked",
    }
    report = target / "reports/watches/2026-01-15"
    assert_stored_matches_expected(
        read_report(report, "balance"), "watch_site_report", sources
    )
    for name in (
        "unreturned_watches",
        "watch_attendance_by_org",
        "watch_plan_fact_daily",
        "work_share_trend",
        "low_activity_daily_count",
        "low_activity_list",
    ):
        assert_stored_matches_expected(read_report(report, name), name, sources)


def test_shift_day_merge_resumes_after_last_applied_batch(sources, target):
    cutoffs = [datetime(2025, 12, 1), datetime(2025, 12, 16), datetime.max]
    shifts.merge_arrivals(sources, target, Scope.of_year(2025), cutoffs[:1])
    shifts.merge_arrivals(sources, target, Scope.of_year(2025), cutoffs)
    files = shifts.MERGED_SHIFT_DAYS.read(target).inputFiles()
    shifts.merge_arrivals(sources, target, Scope.of_year(2025), cutoffs)
    assert shifts.MERGED_SHIFT_DAYS.read(target).inputFiles() == files
    assert len(shifts.MERGED_SHIFT_DAYS.applied_batches(target)) == 3
    assert_stored_matches_expected(
        shifts.MERGED_SHIFT_DAYS.read(target), "shift_day_incremental_merge", sources
    )


def test_open_batch_is_reprocessed_when_new_events_arrive(sources, target):
    cutoffs = [datetime(2025, 12, 1), datetime(2025, 12, 16), datetime.max]
    partial_tables = {
        "gate_events": sources.read("gate_events").filter("loaded_at < '2025-12-20'")
    }
    shifts.merge_arrivals(
        Sources(sources.spark, sources.path, partial_tables),
        target,
        Scope.of_year(2025),
        cutoffs,
    )
    partial_rows = collect_sorted_rows(shifts.MERGED_SHIFT_DAYS.read(target))
    shifts.merge_arrivals(sources, target, Scope.of_year(2025), cutoffs)
    assert collect_sorted_rows(shifts.MERGED_SHIFT_DAYS.read(target)) != partial_rows
    assert_stored_matches_expected(
        shifts.MERGED_SHIFT_DAYS.read(target), "shift_day_incremental_merge", sources
    )


def test_stock_upsert_handles_replays_late_depots_corrections_and_backfills(
    spark, target
):
    def upsert(*lines: tuple) -> list[tuple]:
        rows = [
            {
                "workbook": f"fleet/{depot}/{day}/stock.xlsx",
                "row_no": ord(article),
                "warehouse": "w",
                "article": article,
                "closing_qty": qty,
            }
            for depot, day, article, qty in lines
        ]
        stock.upsert_exports(create_df(spark, rows, layouts.STOCK.schema), target)
        return collect_sorted_rows(
            stock.CURRENT_STOCK.read(target),
            "depot",
            "article",
            "closing_qty",
            "first_export",
            "still_listed",
        )

    exports = [("a", "10", "x", 1), ("a", "10", "y", 2), ("a", "11", "x", 3)]
    depot_a = [("a", "x", 3, "10", True), ("a", "y", 2, "10", False)]
    assert upsert(*exports) == upsert(*exports) == depot_a
    assert upsert(*exports, ("b", "10", "x", 4)) == [
        *depot_a,
        ("b", "x", 4, "10", True),
    ]
    assert upsert(("b", "10", "x", 2)) == [*depot_a, ("b", "x", 2, "10", True)]
    assert upsert(("b", "10", "x", 4)) == [*depot_a, ("b", "x", 4, "10", True)]
    assert upsert(("b", "10", "x", 2)) == [*depot_a, ("b", "x", 2, "10", True)]
    version_before = Versions(target / stock.CURRENT_STOCK.name).latest()["version"]
    assert upsert(*(("b", f"{day:02d}", "x", day) for day in range(1, 31))) == [
        *depot_a,
        ("b", "x", 30, "01", True),
    ]
    assert (
        Versions(target / stock.CURRENT_STOCK.name).latest()["version"]
        == version_before + 30
    )


def test_export_dates_are_upserted_separately_in_chronological_order(
    spark, target, monkeypatch
):
    merged_batches = []
    monkeypatch.setattr(
        IncrementalTable,
        "merge",
        lambda _, __, df, ___: merged_batches.append(
            collect_sorted_rows(df, "last_export")
        ),
    )
    lines = [
        {"workbook": f"fleet/a/{day:02d}/s.xlsx", "warehouse": "w", "article": "x"}
        for day in range(13, 0, -1)
    ]
    stock.upsert_exports(create_df(spark, lines, layouts.STOCK.schema), target)
    assert merged_batches == [[(f"{day:02d}",)] for day in range(1, 14)]
