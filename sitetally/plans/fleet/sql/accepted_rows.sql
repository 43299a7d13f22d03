-- The data rows of the fleet sheets that have all their headers.
-- uses: sheet_rows, sheet_layout_check
SELECT r.* FROM sheet_rows r JOIN sheet_layout_check USING (workbook, sheet) WHERE accepted
