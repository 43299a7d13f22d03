-- uses: watch_activity_load
SELECT DISTINCT employee_id, assign_time, break_s, move_s, work_s, break_pct, move_pct, work_pct,
    (work_pct < 15 OR break_pct > 60) AND least(*COLUMNS('^(break|move|work)_')) > 0 AS low_activity
FROM watch_activity_load WHERE employee_id IS NOT NULL AND assign_time IS NOT NULL
