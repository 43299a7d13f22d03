WITH line_links(source_column, expected_kind) AS (VALUES
    ('organization_id', 'contractor'), ('site_id', 'site'), ('construction_object_id', 'object'),
    ('nomenclature_id', 'item_group'), ('measure_unit_id', 'measure'), ('month_id', 'month')
),
links(source_table, source_column, referent, expected_kind) AS (
    SELECT unnest(['enlarged_plan_lines', 'order_plan_lines', 'order_fact_lines']), source_column, 'ref_entries',
        expected_kind
    FROM line_links
    UNION ALL VALUES
    ('enlarged_plan_lines', 'period_id', 'ref_entries', 'period'),
    ('order_plan_lines', 'inventory_item_type_id', 'ref_entries', 'item_type'),
    ('employees', 'position_id', 'ref_entries', 'position'),
    ('gate_events', 'transaction_type', 'ref_entries', 'transaction_type'),
    ('gate_events', 'master_system_id', 'ref_entries', 'system'),
    ('gate_events', 'territory_id', 'ref_entries', 'territory'),
    ('gate_events', 'person_id', 'badge_holders', NULL),
    ('badge_holders', 'org_id', 'org_units', NULL),
    ('badge_holders', 'employee_id', 'employees', NULL),
    ('watch_assignments', 'employee_id', 'employees', NULL),
    ('watch_readings', 'employee_id', 'employees', NULL),
    ('ref_entries', 'parent_id', 'ref_entries', NULL),
    ('org_units', 'parent_id', 'org_units', NULL)
),
source_rows(source_table, fields) AS (
    SELECT 'enlarged_plan_lines', struct_pack(*COLUMNS('_id$'))::MAP(VARCHAR, BIGINT) FROM enlarged_plan_lines
    UNION ALL SELECT 'order_plan_lines', struct_pack(*COLUMNS('_id$'))::MAP(VARCHAR, BIGINT) FROM order_plan_lines
    UNION ALL SELECT 'order_fact_lines', struct_pack(*COLUMNS('_id$'))::MAP(VARCHAR, BIGINT) FROM order_fact_lines
    UNION ALL SELECT 'gate_events', struct_pack(*COLUMNS('_id$|_type$'))::MAP(VARCHAR, BIGINT) FROM gate_events
    UNION ALL SELECT 'badge_holders', MAP {'org_id': org_id, 'employee_id': employee_id} FROM badge_holders
    UNION ALL SELECT 'employees', MAP {'position_id': position_id} FROM employees
    UNION ALL SELECT 'watch_assignments', MAP {'employee_id': employee_id} FROM watch_assignments
    UNION ALL SELECT 'watch_readings', MAP {'employee_id': employee_id} FROM watch_readings
    UNION ALL SELECT 'ref_entries', MAP {'parent_id': parent_id} FROM ref_entries
    UNION ALL SELECT 'org_units', MAP {'parent_id': parent_id} FROM org_units
),
known(referent, id, kind) AS (
    SELECT 'ref_entries', entry_id, kind FROM ref_entries
    UNION ALL SELECT 'badge_holders', person_id, NULL FROM badge_holders
    UNION ALL SELECT 'employees', employee_id, NULL FROM employees
    UNION ALL SELECT 'org_units', unit_id, NULL FROM org_units
),
uses AS (SELECT links.*, fields[source_column] AS id FROM links JOIN source_rows USING (source_table)),
judged AS (
    SELECT source_table, source_column, uses.id, count(*) AS n,
        CASE WHEN uses.id IS NULL THEN 'null' WHEN known.id IS NULL THEN 'unknown'
            WHEN expected_kind != kind THEN 'wrong_kind' ELSE 'sound' END AS verdict
    FROM uses LEFT JOIN known USING (referent, id)
    GROUP BY ALL
)
SELECT source_table, source_column,
    coalesce(sum(n) FILTER (verdict = 'null'), 0)::BIGINT AS null_rows,
    coalesce(sum(n) FILTER (verdict = 'unknown'), 0)::BIGINT AS unknown_rows,
    coalesce(sum(n) FILTER (verdict = 'wrong_kind'), 0)::BIGINT AS wrong_kind_rows,
    coalesce(sum(n) FILTER (verdict = 'sound'), 0)::BIGINT AS sound_rows,
    count(*) FILTER (verdict = 'unknown') AS unknown_ids,
    first(id ORDER BY n DESC, id) FILTER (verdict = 'unknown') AS top_unknown_id
FROM links LEFT JOIN judged USING (source_table, source_column)
GROUP BY ALL
