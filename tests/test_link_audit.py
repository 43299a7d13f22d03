import json

from sitetally.plans.links.audit import (
    AUDIT,
    FOREIGN_KEYS,
    QUARANTINE,
    audit_foreign_keys,
)
from sitetally.sources.raw import Sources
from tests.support import collect_sorted_rows, write_sources

REF_ENTRIES = [
    (1, "site", "North", None),
    (2, "Site", "South", 77),
    (3, "month", "Май", 1),
]
LINES = [
    {"line_id": line_id, "site_id": site_id, "month_id": month_id}
    for line_id, (site_id, month_id) in enumerate(
        [(1, 3), (2, 3), (9, 1), (9, None), (8, 3), (8, 3), (7, 3), (None, 3)]
    )
]


def test_audit_counts_each_row_once_and_quarantines_foreign_key_violations(
    spark, tmp_path, target
):
    readings = [{"employee_id": 5}, {"employee_id": 1}, {"employee_id": 1}]
    tables = {
        "order_fact_lines": LINES,
        "employees": [{"employee_id": 5}],
        "watch_readings": readings,
    }
    audit_foreign_keys(
        Sources(
            spark, write_sources(tmp_path / "dirty", ref_entries=REF_ENTRIES, **tables)
        ),
        target,
    )

    counts = {row[:2]: row[2:] for row in collect_sorted_rows(AUDIT.read(target))}
    assert len(counts) == len(FOREIGN_KEYS) == 31
    assert counts["order_fact_lines", "site_id"] == (1, 5, 1, 1, 3, 8)
    assert counts["order_fact_lines", "month_id"] == (1, 0, 1, 6, 0, None)
    assert counts["ref_entries", "parent_id"] == (1, 1, 0, 1, 1, 77)
    assert counts["watch_readings", "employee_id"] == (0, 2, 0, 1, 1, 1)
    assert counts["gate_events", "person_id"] == (0, 0, 0, 0, 0, None)

    quarantined_rows = QUARANTINE.read(target, ["order_fact_lines"]).collect()
    kind_mismatches = sorted(
        (row.source_column, row.reason, row.found_kind)
        for row in quarantined_rows
        if row.id in (1, 2)
    )
    assert kind_mismatches == [
        ("month_id", "wrong_kind", "site"),
        ("site_id", "wrong_kind", "Site"),
    ]
    assert sorted(
        json.loads(row.source_row)["line_id"] for row in quarantined_rows
    ) == [1, 2, 2, 3, 4, 5, 6]
    assert QUARANTINE.read(target).count() == 10

    audit_foreign_keys(
        Sources(spark, write_sources(tmp_path / "mended", ref_entries=REF_ENTRIES[:1])),
        target,
    )
    assert QUARANTINE.read(target).isEmpty() and AUDIT.read(target).count() == 31
