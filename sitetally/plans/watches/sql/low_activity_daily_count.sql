-- uses: low_activity_shifts
SELECT project, dt, count(*) AS low_count
FROM low_activity_shifts WHERE project IS NOT NULL AND dt BETWEEN '2026-01-01' AND '2026-01-14' GROUP BY ALL
