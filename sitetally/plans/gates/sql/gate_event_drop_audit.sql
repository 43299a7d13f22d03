-- uses: named_gate_events, org_unit_paths
SELECT system_name,
    CASE WHEN direction IS NULL THEN 'not_a_pass' WHEN utc_time IS NULL THEN 'no_time'
        WHEN NOT in_year THEN 'outside_year' WHEN h.person_id IS NULL THEN 'unknown_person'
        WHEN unit_id IS NULL THEN 'no_path' ELSE 'kept' END AS outcome,
    count(*) AS event_rows
FROM named_gate_events e
LEFT JOIN badge_holders h ON h.person_id = e.person_id
LEFT JOIN org_unit_paths ON unit_id = org_id
GROUP BY ALL
UNION ALL
SELECT system_name, 'repeat', sum(copies - 1)::BIGINT FROM named_gate_events WHERE copies > 1 GROUP BY system_name
