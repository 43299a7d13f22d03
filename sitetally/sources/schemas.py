"""Explicit schemas for the raw tables. Schema inference is never used."""

_PROCUREMENT_LINE_SCHEMA = (
    "line_id bigint, organization_id bigint, site_id bigint, construction_object_id bigint, "
    "nomenclature_id bigint, measure_unit_id bigint, month_id bigint, procurement_plan_type string, "
    "doc_date date, division string, quantity double, cost double"
)

SCHEMAS = {
    # All small lookup tables combined. entry_id is unique across kinds.
    "ref_entries": "entry_id bigint, kind string, name string, parent_id bigint",
    # Ranked business rules. The rule sets are order, enlarged, staff, company and audience.
    "label_rules": (
        "rule_rank bigint, rule_set string, label string, contractor string, site string, "
        "plan_types array<string>, objects array<string>, object_null_ok boolean, divisions array<string>, "
        "division_null_ok boolean, division_not string, keywords array<string>, pattern string"
    ),
    # Deliveries.
    "order_fact_lines": f"{_PROCUREMENT_LINE_SCHEMA}, nomenclature string, reserve_document string, provision_year int",
    # Internal orders.
    "order_plan_lines": (
        f"{_PROCUREMENT_LINE_SCHEMA}, nomenclature string, internal_order string, report_period_year int, "
        "inventory_item_type_id bigint, previous_period_fact_exists string, planned smallint"
    ),
    # The yearly budget by item group.
    "enlarged_plan_lines": f"{_PROCUREMENT_LINE_SCHEMA}, period_id bigint",
    # The turnstile log. Rows with the same event_id are duplicates; loaded_at is in UTC.
    "gate_events": (
        "event_id bigint, moment timestamp_ntz, utc_offset_min int, person_id bigint, transaction_type bigint, "
        "master_system_id bigint, territory_id bigint, loaded_at timestamp_ntz"
    ),
    "badge_holders": (
        "person_id bigint, last_name string, first_name string, middle_name string, org_id bigint, "
        "position_name string, employee_id bigint"
    ),
    "employees": "employee_id bigint, outstaff boolean, position_id bigint, has_smartwatch boolean",
    # The organisation hierarchy. A root is its own parent.
    "org_units": "unit_id bigint, parent_id bigint, name string",
    # One row per smartwatch assignment for a shift.
    "watch_assignments": (
        "employee_id bigint, name string, profession string, project string, division string, "
        "assign_time timestamp_ntz, return_time timestamp_ntz, shift string, manager string"
    ),
    # Smartwatch activity counters per shift; activity_time is formatted as HH:MM:SS.
    "watch_readings": "employee_id bigint, start_date timestamp_ntz, activity_type string, activity_time string",
    # Spreadsheets, one row per stored cell. Row and column indexes are zero-based.
    "sheet_cells": "workbook string, sheet string, row_no int, col_no int, cell_text string",
}
