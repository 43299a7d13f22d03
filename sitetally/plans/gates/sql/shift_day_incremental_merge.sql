-- uses: gate_event_extract, named_gate_events
WITH shifted AS (
    SELECT x.*,
        if((x.direction = 'in' AND hour(x.moment) <= 16) OR (x.direction = 'out' AND hour(x.moment) >= 10),
            'Morning', 'Evening') AS shift,
        x.moment::DATE - if(shift = 'Evening' AND x.direction = 'out', 1, 0) AS shift_date,
        CASE WHEN loaded_at < '2025-12-01' THEN 1 WHEN loaded_at < '2025-12-16' THEN 2 ELSE 3 END AS batch
    FROM gate_event_extract x JOIN named_gate_events USING (event_id)
    WHERE x.system_name = 'abroad'
),
days AS (
    SELECT coalesce(COLUMNS('full_name|outstaff|position_name|function_name|path'), 'Unknown'), shift, shift_date,
        max(moment) FILTER (direction = 'in') AS entry_time, max(moment) FILTER (direction = 'out') AS exit_time,
        min(batch) AS first_batch, max(batch) AS last_batch
    FROM shifted GROUP BY ALL
)
SELECT * EXCLUDE (first_batch, last_batch),
    CASE WHEN entry_time IS NULL THEN 'No entry' WHEN exit_time IS NULL THEN 'No exit' END AS error,
    first_batch, last_batch
FROM days
