-- uses: watch_activity_load, watch_manual_daily_load
SELECT source_table, dt, project, org, * EXCLUDE (source_table, dt, project, org, division, total_pct),
    if(source_table = 'activity_assign' AND return_time IS NULL, 1, 0) AS not_returned
FROM (
    SELECT 'activity_assign' AS source_table, division AS org, * FROM watch_activity_load
    UNION ALL BY NAME
    SELECT 'manual_daily' AS source_table, * FROM watch_manual_daily_load
)
