from datetime import date
from pathlib import Path

import pytest

from sitetally.catalog import QUERIES
from sitetally.cli import main
from sitetally.plans.fleet.stock import CURRENT_STOCK
from sitetally.plans.gates.reports import PRESENCE_TEXT_EXPORT, SHIFT_TEXT_EXPORT
from sitetally.plans.gates.shifts import MERGED_SHIFT_DAYS, SHIFT_DAYS
from sitetally.plans.procurement.allocation import ALLOCATION
from sitetally.plans.refresh.loads import LOADS
from sitetally.statements import build_statement
from sitetally.streaming.roll import ROLL_CALL
from tests.support import assert_results_equal, collect_sorted_rows, run_sql


@pytest.fixture
def run(spark, data_dir, target, capsys):
    """Provide a CLI runner that expands the SOURCE and TARGET placeholders into options and returns stdout."""
    placeholders = {
        "SOURCE": f"--source={data_dir / 'sf0.001'}",
        "TARGET": f"--target={target.path}",
    }

    def run_command(command: str) -> str:
        main([placeholders.get(arg, arg) for arg in command.split()], spark)
        return capsys.readouterr().out

    return run_command


def test_procurement_commands(run, target, data_dir):
    assert "|mart " in run("procurement-nightly SOURCE TARGET --run-id first")
    assert "reconciled" in run("procurement-audit SOURCE TARGET")
    assert "reports/procurement_audiences/2025" in run(
        "procurement-weekly SOURCE TARGET --year 2025"
    )
    assert "|price_effect" in run("procurement-variance TARGET")
    run("allocate-deliveries TARGET")
    assert_results_equal(
        ALLOCATION.read(target),
        run_sql(build_statement("delivery_allocation"), data_dir / "sf0.001"),
    )


def test_link_audit_command(run):
    assert "|gate_events " in run("audit-links SOURCE TARGET")


def test_fleet_commands(run, target):
    assert "|telematics " in run("fleet-morning SOURCE TARGET")
    assert "|stock_value" in run("fleet-report TARGET")
    run("upsert-stock TARGET")
    assert not CURRENT_STOCK.read(target).isEmpty()
    assert "/fleet_current_stock/data-" in run(
        "list-superseded TARGET fleet_current_stock"
    )


def test_workforce_commands(run, target, data_dir):
    output = run(
        "workforce-morning SOURCE TARGET --run-date 2026-01-15 --gate-run-date 2026-01-01"
    ).replace(" ", "")
    expected = collect_sorted_rows(
        run_sql(build_statement("workforce_morning_run"), data_dir / "sf0.001")
    )
    assert [
        f"|{name}|done|1|{stage}|{row_count}|" in output
        for name, stage, row_count in expected
    ] == [True] * 7
    run("export-attendance TARGET")
    run("merge-shift-days SOURCE TARGET --year 2025 2026-02-01")
    assert not PRESENCE_TEXT_EXPORT.read(target).isEmpty()
    assert (
        SHIFT_TEXT_EXPORT.read(target).count()
        == MERGED_SHIFT_DAYS.read(target).count()
        > 0
    )


def test_refresh_runs_single_load_for_given_period_and_system(run, target):
    run(
        "refresh shift_day_load SOURCE TARGET --system home --start 2025-12-01T21:00+00:00 --end 2025-12-05"
    )
    assert target.names() == ["runs", "shift_days"]
    entry_date_range = collect_sorted_rows(
        SHIFT_DAYS.read(target).selectExpr(
            "min(date(entry_time))", "max(date(entry_time))"
        )
    )
    assert entry_date_range == [(date(2025, 12, 2), date(2025, 12, 4))]
    assert set(LOADS) == {name for name in QUERIES if name.endswith("_load")}
    with pytest.raises(SystemExit, match="is empty"):
        run("refresh presence_load SOURCE TARGET --start 2030-01-01")


def test_stream_command(run, target):
    run("stream roll SOURCE TARGET")
    assert not ROLL_CALL.read(target).isEmpty()
    with pytest.raises(SystemExit, match="needs --year"):
        run("stream pairs SOURCE TARGET")


def test_query_command_shows_or_saves(run, spark, tmp_path):
    assert "fulfilment" in run("query order_fulfilment SOURCE")
    assert run(f"query order_fulfilment SOURCE --output {tmp_path / 'saved'}") == ""
    assert "fulfilment" in spark.read.parquet(str(tmp_path / "saved")).columns


def test_every_query_is_documented():
    query_docs = (Path(__file__).parent.parent / "docs/queries.md").read_text()
    assert [
        name
        for name, query in QUERIES.items()
        if f"| `{name}` | {query.__doc__} |" not in query_docs
    ] == []
