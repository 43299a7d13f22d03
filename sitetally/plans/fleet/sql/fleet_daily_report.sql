-- uses: stock_sheet_load, service_sheet_load, own_vehicle_cost_load, client_debt_load, supplier_debt_load
-- uses: telematics_load, vehicle_order_load, trip_sheet_load
SELECT string_split(workbook, '/')[2] AS depot, string_split(workbook, '/')[3] AS export_date,
    round(sum(COLUMNS(* EXCLUDE workbook)), 3)
FROM (
    SELECT workbook, coalesce(closing_value, 0) AS stock_value FROM stock_sheet_load
    UNION ALL BY NAME SELECT workbook, coalesce(amount, 0) AS service_amount FROM service_sheet_load
    UNION ALL BY NAME SELECT workbook, coalesce(amount, 0) AS billed_amount FROM own_vehicle_cost_load
    UNION ALL BY NAME SELECT workbook, coalesce(debt, 0) AS receivable FROM client_debt_load
    UNION ALL BY NAME SELECT workbook, coalesce(debt, 0) AS payable FROM supplier_debt_load
    UNION ALL BY NAME
    SELECT workbook, coalesce(mileage, 0) AS mileage, coalesce(fuel_used, 0) AS fuel_used FROM telematics_load
    UNION ALL BY NAME SELECT workbook, coalesce(total_count, 0) AS order_count FROM vehicle_order_load
    UNION ALL BY NAME SELECT workbook, coalesce(trip_count, 0) AS trip_count FROM trip_sheet_load
)
WHERE len(string_split(workbook, '/')) >= 3
GROUP BY ALL
