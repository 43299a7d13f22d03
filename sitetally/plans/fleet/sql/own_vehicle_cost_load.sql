-- uses: accepted_rows
SELECT workbook, row_no, texts[place['Document'][1]] AS document, texts[place['Counterparty'][1]] AS counterparty,
    texts[place['Department'][1]] AS department, texts[place['Project'][1]] AS project,
    texts[place['Vehicle'][1]] AS vehicle, numbers[place['Tariff'][1]] AS tariff,
    texts[place['Type.Parent'][1]] AS vehicle_class, texts[place['Day'][1]] AS day_text,
    numbers[place['Hours'][1]] AS billed_hours, numbers[place['Amount'][1]] AS amount, report_stamp
FROM accepted_rows WHERE sheet = 'own_cost'
