-- The hand-outs with little work or much idling.
-- uses: watch_activity_load
SELECT * FROM watch_activity_load WHERE (work_pct < 15 OR break_pct > 60) AND COLUMNS('^(break|move|work)_') > 0
