-- uses: sheet_layout_check
SELECT sheet, count(workbook) AS workbooks, count(*) FILTER (NOT accepted) AS rejected_workbooks,
    coalesce(sum(data_rows) FILTER (accepted), 0)::BIGINT AS stored_rows
FROM unnest(['stock', 'cost_items', 'service', 'client_debt', 'supplier_debt', 'vehicle_orders', 'own_cost',
    'telematics', 'trips']) loads(sheet)
LEFT JOIN sheet_layout_check USING (sheet)
GROUP BY ALL
