-- uses: shift_report_rows
WITH counts AS (
    SELECT site, group_type, shift, count(DISTINCT full_name) AS headcount, count(*) FILTER (failed) AS failed_count
    FROM shift_report_rows GROUP BY ALL
),
ranks AS (
    SELECT site, (row_number() OVER (ORDER BY sum(headcount) DESC, site))::INT AS headcount_rank,
        (row_number() OVER (ORDER BY sum(failed_count) DESC, site))::INT AS failed_rank
    FROM counts GROUP BY site
)
SELECT * FROM counts JOIN ranks USING (site)
