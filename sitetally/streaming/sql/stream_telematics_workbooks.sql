-- uses: telematics_load
SELECT trim(vehicle, ' ') AS vehicle, count(DISTINCT workbook) AS workbooks, count(*) AS reading_rows,
    coalesce(round(sum(COLUMNS('^(mileage|moving_hours|fuel_used)$')), 3), 0)
FROM telematics_load WHERE trim(vehicle, ' ') <> '' GROUP BY ALL
