-- uses: accepted_rows
SELECT workbook, row_no, texts[1] AS warehouse, texts[4] AS article, texts[5] AS item_name, texts[8] AS ledger_group,
    texts[9] AS item_kind, texts[10] AS measure,
    numbers[place['Quantity'][1]] AS opening_qty, numbers[place['Value'][1]] AS opening_value,
    numbers[place['Quantity'][2]] AS received_qty, numbers[place['Value'][2]] AS received_value,
    numbers[place['Quantity'][3]] AS issued_qty, numbers[place['Value'][3]] AS issued_value,
    numbers[place['Quantity'][4]] AS closing_qty, numbers[place['Value'][4]] AS closing_value, report_stamp
FROM accepted_rows WHERE sheet = 'stock'
