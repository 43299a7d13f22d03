-- uses: sheet_rows
WITH days AS (
    SELECT *, trim(texts[place['Date'][1]], ' ') AS written, texts[place['Project'][1]] AS project,
        if(regexp_full_match(written, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?'),
            try_strptime(written, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])::DATE, NULL) AS dt
    FROM sheet_rows WHERE dt <= '2026-01-14' AND project IS NOT NULL
),
needs AS (
    SELECT dt, project, texts[place['Division'][1]] AS org, numbers[place['Needed'][1]] AS needed
    FROM days WHERE sheet = 'DailyTable2'
),
stock AS (
    SELECT dt, project, numbers[place['Devices'][1]] AS devices, numbers[place['NoBumper'][1]] AS no_bumper,
        numbers[place['Damaged'][1]] AS damaged, numbers[place['Lost'][1]] AS lost,
        numbers[place['ChargingFault'][1]] AS charging_fault, numbers[place['TechnicalFault'][1]] AS technical_fault
    FROM days WHERE sheet = 'DailyTable1'
)
SELECT dt, project, org, coalesce(try_cast(trunc(COLUMNS(* EXCLUDE (dt, project, org))) AS BIGINT), 0)
FROM needs LEFT JOIN stock USING (dt, project)
