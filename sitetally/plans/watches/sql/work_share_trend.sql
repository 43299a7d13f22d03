-- uses: watch_activity_load
WITH person_days AS (
    SELECT project, division AS org, dt, employee_id, avg(work_pct) AS share
    FROM watch_activity_load WHERE work_pct > 0 AND COLUMNS(['dt', 'project', 'division', 'employee_id']) IS NOT NULL
    GROUP BY ALL
),
previous AS (
    SELECT project, org, avg(share) AS mean
    FROM person_days WHERE dt BETWEEN '2025-12-01' AND '2025-12-31' GROUP BY ALL
)
SELECT project, org, dt, round_even(round(avg(share), 9), 0)::INT AS current_pct,
    coalesce(round_even(round(any_value(mean), 9), 0), 0)::INT AS previous_pct
FROM person_days LEFT JOIN previous USING (project, org)
WHERE dt BETWEEN '2026-01-01' AND '2026-01-14'
GROUP BY project, org, dt
