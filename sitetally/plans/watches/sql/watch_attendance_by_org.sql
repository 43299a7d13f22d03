-- uses: watch_report_base
WITH companies AS (
    SELECT project, org, false AS is_total, count(assign_time) AS issued,
        coalesce(sum(has_smartwatch), 0)::BIGINT AS expected, expected - issued AS missing,
        count(DISTINCT assign_time) AS issued_times, count(DISTINCT employee_id) AS issued_people
    FROM watch_report_base WHERE dt = '2026-01-14' AND project IS NOT NULL AND org IS NOT NULL
    GROUP BY project, org HAVING NOT (issued = 0 AND expected = 0 AND missing = 0)
)
SELECT * FROM companies
UNION ALL
SELECT project, 'TOTAL:', true, sum(COLUMNS(* EXCLUDE (project, org, is_total)))::BIGINT FROM companies GROUP BY project
