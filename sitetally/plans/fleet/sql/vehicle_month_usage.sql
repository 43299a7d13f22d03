-- uses: telematics_load, own_vehicle_cost_load, service_sheet_load
WITH totals AS (
    SELECT string_split(workbook, '/')[2] AS depot, string_split(workbook, '/')[3] AS export_date,
        trim(vehicle, ' ') AS vehicle, coalesce(round(sum(COLUMNS(* EXCLUDE (workbook, vehicle))), 3), 0)
    FROM (
        SELECT workbook, vehicle, mileage, fuel_used FROM telematics_load
        UNION ALL BY NAME SELECT workbook, vehicle, billed_hours, amount AS billed_amount FROM own_vehicle_cost_load
        UNION ALL BY NAME SELECT workbook, vehicle, amount AS service_amount FROM service_sheet_load
    )
    GROUP BY ALL
)
SELECT *, 100 * fuel_used / nullif(mileage, 0) AS litres_per_100km,
    service_amount / nullif(mileage, 0) AS service_per_km
FROM totals WHERE export_date IS NOT NULL AND vehicle <> ''
