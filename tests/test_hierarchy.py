import random

import pytest

from sitetally.catalog import QUERIES
from sitetally.operators.hierarchy import resolve_ancestors
from tests.support import (
    assert_agrees_with_sql,
    create_df,
    collect_sorted_rows,
    write_sources,
)

ORG_QUERIES = ["org_unit_paths", "org_tree_faults", "org_headcount_rollup"]


def build_unit_chain(first_id: int, length: int, parent_id: int | None) -> list[tuple]:
    return [
        (unit_id, parent_id if unit_id == first_id else unit_id - 1, f"u{unit_id}")
        for unit_id in range(first_id, first_id + length)
    ]


@pytest.mark.parametrize("length", [1, 4, 5, 6, 24, 25, 26])
def test_resolve_ancestors_handles_chain_lengths_at_iteration_boundaries(spark, length):
    nodes = (
        build_unit_chain(100, length, 100)
        + build_unit_chain(200, length, None)
        + build_unit_chain(300, length, 7)
        + build_unit_chain(400, 2, 401)
    )
    resolved_df = resolve_ancestors(
        create_df(spark, nodes, "node int, parent int, name string")
    )
    expected_acyclic = [
        (top_id + depth, top_id, top_id == 100, depth)
        for top_id in (100, 200, 300)
        for depth in range(length)
    ]
    assert collect_sorted_rows(
        resolved_df, "node", "top", "rooted", "depth"
    ) == expected_acyclic + [
        (400, None, False, None),
        (401, None, False, None),
    ]


def test_paths_exclude_root_and_propagate_null_names(spark, tmp_path):
    units = [
        (1, 1, "Staff"),
        (2, 1, "North / East"),
        (3, 2, ""),
        (4, 2, None),
        (5, 4, "Crew"),
        (6, 6, "Visitors"),
        (7, 6, "Guests"),
        (8, None, "Staff"),
        (9, 8, "Not below a root"),
    ]
    assert collect_sorted_rows(
        QUERIES["org_unit_paths"](spark, write_sources(tmp_path, org_units=units))
    ) == [
        (2, "Staff", 1, "North / East"),
        (3, "Staff", 2, "North / East / "),
        (4, "Staff", 2, None),
        (5, "Staff", 3, None),
    ]


def test_cycle_fault_is_attributed_to_min_unit_id_in_cycle(spark, tmp_path):
    units = [
        (1, 2, "below"),
        (2, 9, "below"),
        (8, 9, "in"),
        (9, 8, "in"),
        (20, 99, "orphan"),
        (21, 20, "its child"),
    ]
    source_path = write_sources(
        tmp_path, org_units=units, badge_holders=[{"person_id": 1, "org_id": 21}]
    )
    assert collect_sorted_rows(QUERIES["org_tree_faults"](spark, source_path)) == [
        (1, "below_cycle", 8, 0),
        (2, "below_cycle", 8, 0),
        (8, "in_cycle", 8, 0),
        (9, "in_cycle", 8, 0),
        (20, "orphan", 20, 0),
        (21, "orphan", 20, 1),
    ]


@pytest.mark.parametrize("name", ORG_QUERIES)
def test_org_queries_match_sql_on_deep_malformed_hierarchy(spark, tmp_path, name):
    rng = random.Random(3)
    units = [
        (0, 0, "Staff"),
        (1, 1, "Visitors"),
        *build_unit_chain(1000, 140, 0),
        *build_unit_chain(2000, 40, 2030),
        *build_unit_chain(3000, 30, None),
    ]
    for unit_id in range(2, 400):
        units.append(
            (
                unit_id,
                rng.choice(units)[0],
                rng.choice(["a", "b/c", "Уволенные"] * 20 + [None]),
            )
        )
    holders = [
        {
            "person_id": n,
            "org_id": rng.choice(units)[0],
            "employee_id": rng.choice([1, 2, 3, None]),
        }
        for n in range(900)
    ]
    employees = [{"employee_id": 1, "has_smartwatch": True}, {"employee_id": 2}]
    source_path = write_sources(
        tmp_path, org_units=units, badge_holders=holders, employees=employees
    )
    assert_agrees_with_sql(spark, name, source_path)
