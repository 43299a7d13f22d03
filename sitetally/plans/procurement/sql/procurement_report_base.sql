-- uses: plan_fact_mart, sheet_rows
WITH units AS (
    SELECT texts[0] AS unit_key, row_no AS map_row, texts[1] AS unit_number, texts[2] AS unit_group,
        texts[3] AS unit_name, numbers[4] AS unit_order
    FROM sheet_rows WHERE workbook = 'lookup/unit_map.xlsx' AND sheet = 'unit_map'
),
mapped AS (
    SELECT *,
        if(previous_period_fact_exists = 'Нет', f_q, 0) AS in_plan_qty,
        if(previous_period_fact_exists = 'Нет', f_c, 0) AS in_plan_cost,
        if(previous_period_fact_exists = 'Да', f_q, 0) AS off_plan_qty,
        if(previous_period_fact_exists = 'Да', f_c, 0) AS off_plan_cost
    FROM plan_fact_mart
    LEFT JOIN units ON unit_key = string_split(directory_label, '_')[3] || string_split(directory_label, '_')[4]
    WHERE year_label = '2025 год'
)
SELECT month_name, month_number, item_label, directory_label, map_row, unit_number, unit_group, unit_name, unit_order,
    sum(COLUMNS('^([ep]_[qc]|(in|off)_plan_.*)$')::DECIMAL(20, 3))::DOUBLE
FROM mapped GROUP BY ALL
