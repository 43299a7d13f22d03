-- The cells of known sheets, with their sheet's layout and their value as a number.
SELECT c.*, header_row, stamp_row, stamp_col,
    if(regexp_full_match(trim(cell_text, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'),
        try_cast(cell_text AS DOUBLE), NULL) AS cell_number,
    sheet NOT IN ('unit_map', 'DailyTable1', 'DailyTable2') AS of_fleet
FROM sheet_cells c
JOIN (VALUES
    ('stock', 9, 3, 3), ('cost_items', 0, NULL, NULL), ('service', 7, 1, 2), ('client_debt', 20, 3, 3),
    ('supplier_debt', 21, 3, 3), ('vehicle_orders', 5, 1, 2), ('own_cost', 3, 1, 2), ('telematics', 8, 3, 2),
    ('trips', 3, 1, 2), ('unit_map', 0, NULL, NULL), ('DailyTable1', 0, NULL, NULL), ('DailyTable2', 0, NULL, NULL)
) layouts(sheet, header_row, stamp_row, stamp_col) USING (sheet)
