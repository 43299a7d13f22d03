-- uses: watch_report_base
SELECT project, dt, coalesce(max(devices - damaged - lost), 0) AS usable, count(assign_time) AS issued
FROM watch_report_base WHERE project IS NOT NULL AND dt BETWEEN '2026-01-01' AND '2026-01-14' GROUP BY ALL
