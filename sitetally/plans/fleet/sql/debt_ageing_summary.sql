-- uses: client_debt_load, supplier_debt_load
WITH newest AS (
    SELECT *, string_split(workbook, '/')[2] AS depot, string_split(workbook, '/')[3] AS export_date
    FROM (
        SELECT true AS owed, trim(client, ' ') AS counterparty, * FROM client_debt_load
        UNION ALL
        SELECT false, trim(supplier, ' '), * FROM supplier_debt_load
    )
    QUALIFY export_date = max(export_date) OVER (PARTITION BY owed, depot)
)
SELECT counterparty, count(DISTINCT depot) AS depots,
    coalesce(round(sum(debt) FILTER (owed), 3), 0) AS receivable,
    coalesce(round(sum(overdue) FILTER (owed), 3), 0) AS receivable_overdue,
    coalesce(round(sum(overdue_180) FILTER (owed), 3), 0) AS receivable_180,
    coalesce(round(sum(debt) FILTER (NOT owed), 3), 0) AS payable,
    coalesce(round(sum(overdue) FILTER (NOT owed), 3), 0) AS payable_overdue,
    coalesce(round(sum(overdue_180) FILTER (NOT owed), 3), 0) AS payable_180,
    coalesce(round(sum(if(owed, debt, -debt)), 3), 0) AS net
FROM newest WHERE counterparty <> '' GROUP BY ALL
