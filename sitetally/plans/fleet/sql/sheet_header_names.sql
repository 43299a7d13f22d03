-- uses: placed_cells, sheet_headers
WITH spans AS (
    SELECT workbook, sheet, unnest(range(max(col_no) + 1))::INT AS col_no
    FROM placed_cells WHERE of_fleet AND row_no >= header_row AND cell_text IS NOT NULL GROUP BY workbook, sheet
)
SELECT workbook, sheet, col_no, cell_text AS raw_header,
    CASE WHEN coalesce(cell_text, '') = '' THEN 'Unnamed: ' || col_no WHEN occurrence = 1 THEN cell_text
        ELSE cell_text || '.' || (occurrence - 1) END AS header_name
FROM spans LEFT JOIN sheet_headers USING (workbook, sheet, col_no)
