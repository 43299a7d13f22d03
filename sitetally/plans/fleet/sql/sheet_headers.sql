-- The header cells, numbered from the left among those with the same text.
-- uses: placed_cells
SELECT workbook, sheet, col_no, cell_text,
    row_number() OVER (PARTITION BY workbook, sheet, cell_text ORDER BY col_no) AS occurrence
FROM placed_cells WHERE row_no = header_row AND cell_text IS NOT NULL
