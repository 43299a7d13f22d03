-- uses: accepted_rows
SELECT workbook, row_no, texts[1] AS supplier, numbers[11] AS debt, numbers[14] AS debt_share, numbers[15] AS overdue,
    numbers[16] AS overdue_pct, numbers[17] AS overdue_days, numbers[18] AS counter_debt, numbers[19] AS expected,
    numbers[20] AS not_due, numbers[21] AS overdue_1_29, numbers[22] AS overdue_30_179, numbers[23] AS overdue_180,
    report_stamp
FROM accepted_rows WHERE sheet = 'supplier_debt'
