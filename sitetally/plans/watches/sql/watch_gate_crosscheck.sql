-- uses: named_gate_events
WITH entered AS (
    SELECT employee_id, moment::DATE AS dt, min(moment) AS first_entry
    FROM named_gate_events JOIN badge_holders USING (person_id) WHERE direction = 'in' GROUP BY ALL
),
issued AS (
    SELECT employee_id, assign_time::DATE AS dt, min(assign_time) AS first_assign FROM watch_assignments GROUP BY ALL
)
SELECT employee_id, dt, first_entry, first_assign,
    CASE WHEN first_entry IS NULL THEN 'no_entry' WHEN first_assign IS NULL THEN 'no_watch' ELSE 'both' END AS finding
FROM entered FULL JOIN issued USING (employee_id, dt)
WHERE employee_id IS NOT NULL AND dt IS NOT NULL
    AND (first_assign IS NOT NULL OR employee_id IN (SELECT employee_id FROM employees WHERE has_smartwatch))
