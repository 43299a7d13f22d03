-- uses: placed_cells, sheet_headers, sheet_layout_check
WITH named AS (
    SELECT workbook, sheet, row_no, col_no, c.cell_text,
        ['debt_share', 'overdue', 'overdue_pct', 'overdue_days', 'counter_debt', 'expected', 'not_due',
            'overdue_1_29', 'overdue_30_179', 'overdue_180'] AS ageing,
        CASE
            WHEN sheet = 'stock' THEN ['opening', 'received', 'issued', 'closing'][occurrence]
                || (MAP {'Quantity': '_qty', 'Value': '_value'})[h.cell_text]
            WHEN sheet = 'service' AND occurrence = 1
                THEN (MAP {'Records': 'record_count', 'Amount': 'amount', 'Net amount': 'net_amount'})[h.cell_text]
            WHEN sheet = 'own_cost' AND occurrence = 1
                THEN (MAP {'Tariff': 'tariff', 'Hours': 'billed_hours', 'Amount': 'amount'})[h.cell_text]
            WHEN sheet = 'trips' AND occurrence = 1 AND h.cell_text = 'Count' THEN 'trip_count'
            WHEN (sheet, col_no) IN (('client_debt', 8), ('supplier_debt', 11)) THEN 'debt'
            WHEN sheet = 'client_debt' AND col_no >= 11 THEN ageing[col_no - 10]
            WHEN sheet = 'supplier_debt' AND col_no >= 14 THEN ageing[col_no - 13]
            WHEN sheet = 'vehicle_orders' AND col_no >= 13
                THEN ['open', 'assigned', 'rejected', 'done', 'total'][col_no - 12] || '_count'
            WHEN sheet = 'telematics' AND col_no >= 6
                THEN ['mileage', 'moving_hours', 'idling_hours', 'fuel_level', 'fuel_used', 'idling_fuel'][col_no - 5]
        END AS column_name
    FROM placed_cells c
    JOIN sheet_layout_check USING (workbook, sheet)
    LEFT JOIN sheet_headers h USING (workbook, sheet, col_no)
    WHERE accepted AND row_no > header_row AND c.cell_text IS NOT NULL AND cell_number IS NULL
)
SELECT workbook, sheet, row_no, col_no, column_name, cell_text FROM named WHERE column_name IS NOT NULL
