-- uses: shift_day_load, presence_load, watch_activity_load, watch_manual_daily_load
-- uses: shift_daily_report, presence_explorer_export, watch_site_report
SELECT 'shift_day_load' AS target, 'load' AS stage, count(*) AS stored_rows FROM shift_day_load
UNION ALL SELECT 'presence_load', 'load', count(*) FROM presence_load
UNION ALL SELECT 'watch_activity_load', 'load', count(*) FROM watch_activity_load
UNION ALL SELECT 'watch_manual_daily_load', 'load', count(*) FROM watch_manual_daily_load
UNION ALL SELECT 'shift_daily_report', 'report', count(*) FROM shift_daily_report
UNION ALL SELECT 'presence_explorer_export', 'report', count(*) FROM presence_explorer_export
UNION ALL SELECT 'watch_site_report', 'report', count(*) FROM watch_site_report
