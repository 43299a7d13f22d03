-- uses: telematics_load
WITH readings AS (
    SELECT workbook, row_no, trim(vehicle, ' ') AS vehicle, mileage, fuel_used
    FROM telematics_load WHERE mileage IS NOT NULL AND fuel_used IS NOT NULL AND trim(vehicle, ' ') <> ''
),
lines AS (
    SELECT vehicle, regr_intercept(fuel_used, mileage) AS base_litres, regr_slope(fuel_used, mileage) AS litres_per_km
    FROM readings GROUP BY ALL HAVING count(*) >= 5 AND count(DISTINCT mileage) >= 2
)
SELECT *, base_litres + litres_per_km * mileage AS expected_fuel FROM readings JOIN lines USING (vehicle)
