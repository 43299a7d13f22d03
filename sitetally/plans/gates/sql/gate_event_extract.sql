-- uses: named_gate_events, org_unit_paths
SELECT event_id, moment, direction, system_name, territory_type, person_id,
    last_name || ' ' || first_name || ' ' || middle_name AS full_name, if(outstaff, 'Да', 'Нет') AS outstaff,
    position_name, f.name AS function_name, path
FROM named_gate_events
JOIN badge_holders USING (person_id)
JOIN org_unit_paths ON unit_id = org_id
LEFT JOIN employees USING (employee_id)
LEFT JOIN ref_entries p ON p.entry_id = position_id
LEFT JOIN ref_entries f ON f.entry_id = p.parent_id
WHERE direction IS NOT NULL AND in_year
