-- uses: exact_report_base
SELECT DISTINCT month_number, month_name,
    nullif(round(sum(COLUMNS('^(.*_c|.*_cost)$')) OVER (ORDER BY month_number), 2), 0)::DOUBLE AS "cum_\1"
FROM exact_report_base WHERE month_number IS NOT NULL
