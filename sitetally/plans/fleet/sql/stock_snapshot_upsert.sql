-- uses: stock_sheet_load
WITH lines AS (
    SELECT *, string_split(workbook, '/')[2] AS depot, string_split(workbook, '/')[3] AS export_date
    FROM stock_sheet_load WHERE warehouse IS NOT NULL AND article IS NOT NULL AND export_date IS NOT NULL
)
SELECT depot, warehouse, article, item_name, closing_qty, closing_value,
    min(export_date) OVER (PARTITION BY depot, warehouse, article) AS first_export, export_date AS last_export,
    export_date = max(export_date) OVER (PARTITION BY depot) AS still_listed
FROM lines
QUALIFY 1 = row_number() OVER (
    PARTITION BY depot, warehouse, article ORDER BY export_date DESC, workbook DESC, row_no DESC
)
