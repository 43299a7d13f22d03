-- uses: accepted_rows
SELECT workbook, row_no, texts[0] AS day_text, texts[3] AS vehicle, numbers[6] AS mileage, numbers[7] AS moving_hours,
    numbers[8] AS idling_hours, numbers[9] AS fuel_level, numbers[10] AS fuel_used, numbers[11] AS idling_fuel,
    report_stamp
FROM accepted_rows WHERE sheet = 'telematics'
