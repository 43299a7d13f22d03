-- uses: accepted_rows
SELECT workbook, row_no, texts[place['Vehicle.Garage'][1]] AS garage_no, texts[place['Driver'][1]] AS driver,
    texts[place['Registrar'][1]] AS registrar, texts[place['Date'][1]] AS started_text,
    texts[place['Counterparty'][1]] AS counterparty, texts[place['Order'][1]] AS order_no,
    texts[place['Finished'][1]] AS finished_text, texts[place['Closed'][1]] AS closed_by_driver,
    texts[place['Travel'][1]] AS business_trip, texts[place['Department'][1]] AS department,
    texts[place['Organization'][1]] AS organization, texts[place['Date'][2]] AS handed_in_text,
    numbers[place['Count'][1]] AS trip_count, report_stamp
FROM accepted_rows WHERE sheet = 'trips'
