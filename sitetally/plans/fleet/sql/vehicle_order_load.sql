-- uses: accepted_rows
SELECT workbook, row_no, texts[0] AS ownership, texts[3] AS vehicle_type, texts[4] AS vehicle_class,
    texts[6] AS customer, texts[7] AS requirement, texts[8] AS vehicle, texts[9] AS vehicle_owner,
    texts[10] AS order_status, texts[11] AS reject_reason, texts[12] AS order_no, numbers[13] AS open_count,
    numbers[14] AS assigned_count, numbers[15] AS rejected_count, numbers[16] AS done_count,
    numbers[17] AS total_count, report_stamp
FROM accepted_rows WHERE sheet = 'vehicle_orders'
