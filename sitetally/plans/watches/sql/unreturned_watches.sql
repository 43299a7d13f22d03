SELECT project,
    (row_number() OVER (PARTITION BY project ORDER BY full_name NULLS LAST, manager NULLS LAST, org NULLS LAST))::INT
        AS list_position,
    full_name, manager, org
FROM (
    SELECT DISTINCT project, name AS full_name, manager, division AS org FROM watch_assignments
    WHERE assign_time::DATE = '2026-01-14' AND return_time IS NULL AND project IS NOT NULL
)
