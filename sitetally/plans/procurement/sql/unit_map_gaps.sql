-- uses: procurement_report_base
WITH per_match AS (
    SELECT directory_label, map_row, round(sum(COLUMNS('_(c|cost)$')::DECIMAL(20, 3)), 2)::DOUBLE,
        any_value(unit_number || unit_group || unit_name || unit_order) IS NOT NULL AS complete
    FROM procurement_report_base WHERE directory_label IS NOT NULL GROUP BY directory_label, map_row
)
SELECT directory_label, count(map_row) AS map_rows,
    CASE map_rows WHEN 0 THEN 'unmapped' WHEN 1 THEN 'incomplete' ELSE 'repeated' END AS gap,
    any_value(COLUMNS('_(c|cost)$'))
FROM per_match GROUP BY directory_label HAVING map_rows > 1 OR NOT bool_and(complete)
