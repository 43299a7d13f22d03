-- uses: audience_report_base
SELECT DISTINCT audience, month_number,
    round(sum(COLUMNS('_(c|cost)$')) OVER (PARTITION BY audience, month_number), 2)::DOUBLE,
    nullif(round(sum(COLUMNS('^(.*_c|.*_cost)$')) OVER (PARTITION BY audience ORDER BY month_number), 2), 0)::DOUBLE
        AS "cum_\1"
FROM audience_report_base WHERE month_number IS NOT NULL
