-- uses: accepted_rows
SELECT workbook, row_no, texts[1] AS client, numbers[8] AS debt, numbers[11] AS debt_share, numbers[12] AS overdue,
    numbers[13] AS overdue_pct, numbers[14] AS overdue_days, numbers[15] AS counter_debt, numbers[16] AS expected,
    numbers[17] AS not_due, numbers[18] AS overdue_1_29, numbers[19] AS overdue_30_179, numbers[20] AS overdue_180,
    report_stamp
FROM accepted_rows WHERE sheet = 'client_debt'
