-- uses: accepted_rows
SELECT workbook, row_no, texts[place['Object'][1]] AS vehicle, texts[place['Item'][1]] AS cost_item,
    numbers[place['Records'][1]] AS record_count, numbers[place['Amount'][1]] AS amount,
    numbers[place['Net amount'][1]] AS net_amount, report_stamp
FROM accepted_rows WHERE sheet = 'service'
