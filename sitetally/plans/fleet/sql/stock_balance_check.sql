-- uses: stock_sheet_load
SELECT workbook, row_no, warehouse, article,
    round(closing_qty - (opening_qty + received_qty - issued_qty), 3) AS qty_gap,
    round(closing_value - (opening_value + received_value - issued_value), 3) AS value_gap
FROM (SELECT workbook, row_no, warehouse, article, coalesce(COLUMNS('_(qty|value)$'), 0) FROM stock_sheet_load)
WHERE abs(qty_gap) > 0.01 OR abs(value_gap) > 0.01
