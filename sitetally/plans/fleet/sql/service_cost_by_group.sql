-- uses: service_sheet_load, cost_dictionary_load
WITH lines AS (
    SELECT s.*, coalesce(d.cost_group, 'Unknown') AS cost_group
    FROM service_sheet_load s
    LEFT JOIN (SELECT DISTINCT ON (cost_item) * FROM cost_dictionary_load ORDER BY workbook, row_no) d USING (cost_item)
    WHERE cost_item IS NOT NULL
)
SELECT (grouping(cost_group) + grouping(cost_item))::INT AS total_level, cost_group, cost_item, count(*) AS line_count,
    coalesce(round(sum(COLUMNS('record_count|amount')), 3), 0)
FROM lines GROUP BY ROLLUP (cost_group, cost_item) HAVING count(*) > 0
