-- Every gate event once, with its names, its direction if it is a pass, and its number of copies.
SELECT g.*, moment - to_minutes(utc_offset_min) AS utc_time, t.name AS event_name, s.name AS system_name,
    r.name AS territory_name, k.name AS territory_type,
    CASE t.name WHEN 'Normal entry by key' THEN 'in' WHEN 'Normal exit by key' THEN 'out' END AS direction,
    utc_time BETWEEN TIMESTAMP '2024-12-31 21:00:00' AND TIMESTAMP '2025-12-31 21:00:00' AS in_year
FROM (SELECT *, count(*) AS copies FROM gate_events GROUP BY ALL) g
LEFT JOIN ref_entries t ON t.entry_id = g.transaction_type
LEFT JOIN ref_entries s ON s.entry_id = g.master_system_id
LEFT JOIN ref_entries r ON r.entry_id = g.territory_id
LEFT JOIN ref_entries k ON k.entry_id = r.parent_id
