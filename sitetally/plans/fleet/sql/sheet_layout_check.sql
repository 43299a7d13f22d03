-- uses: placed_cells, sheet_headers
WITH sheets AS (
    SELECT workbook, sheet,
        sheet <> 'cost_items' AND count(cell_text) FILTER (row_no = stamp_row AND col_no = stamp_col) = 0
            AS stamp_missing,
        count(DISTINCT row_no) FILTER (row_no > header_row AND cell_text IS NOT NULL) AS data_rows
    FROM placed_cells WHERE of_fleet GROUP BY workbook, sheet
),
required AS (
    SELECT sheet, occurrence, unnest(texts) AS cell_text FROM (VALUES
        ('stock', 4, ['Quantity', 'Value']),
        ('cost_items', 1, ['Item', 'Group']),
        ('service', 1, ['Object', 'Item', 'Records', 'Amount', 'Net amount']),
        ('own_cost', 1, ['Document', 'Counterparty', 'Department', 'Project', 'Vehicle', 'Tariff', 'Type.Parent',
            'Day', 'Hours', 'Amount']),
        ('trips', 1, ['Vehicle.Garage', 'Driver', 'Registrar', 'Counterparty', 'Order', 'Finished', 'Closed',
            'Travel', 'Department', 'Organization', 'Count']),
        ('trips', 2, ['Date'])
    ) needs(sheet, occurrence, texts)
),
lacking AS (
    SELECT workbook, sheet, string_agg(cell_text, '|' ORDER BY cell_text) AS headers
    FROM sheets JOIN required USING (sheet) ANTI JOIN sheet_headers USING (workbook, sheet, cell_text, occurrence)
    GROUP BY ALL
)
SELECT workbook, sheet, coalesce(headers, '') AS missing_headers, headers IS NULL AS accepted, stamp_missing, data_rows
FROM sheets LEFT JOIN lacking USING (workbook, sheet)
