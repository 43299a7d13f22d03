-- The data rows. `texts` and `numbers` map column numbers to values; `place` maps a header to its columns.
-- uses: placed_cells, sheet_headers
WITH data_rows AS (
    SELECT workbook, sheet, row_no, map_from_entries(list((col_no, cell_text))) AS texts,
        map_from_entries(list((col_no, cell_number))) AS numbers
    FROM placed_cells WHERE row_no > header_row AND cell_text IS NOT NULL GROUP BY ALL
),
places AS (
    SELECT workbook, sheet, map_from_entries(list((cell_text, cols))) AS place
    FROM (SELECT workbook, sheet, cell_text, list(col_no ORDER BY col_no) AS cols FROM sheet_headers GROUP BY ALL)
    GROUP BY ALL
),
stamps AS (
    SELECT workbook, sheet, cell_text AS report_stamp FROM placed_cells WHERE row_no = stamp_row AND col_no = stamp_col
)
SELECT * FROM data_rows LEFT JOIN places USING (workbook, sheet) LEFT JOIN stamps USING (workbook, sheet)
