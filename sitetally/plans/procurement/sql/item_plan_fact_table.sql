-- uses: exact_report_base
WITH items AS (
    SELECT item_label, sum(COLUMNS(* EXCLUDE item_label))::DOUBLE
    FROM (SELECT item_label, e_c, p_c, in_plan_cost, e_q, p_q, in_plan_qty FROM exact_report_base) GROUP BY ALL
)
SELECT *, replace(format('{:,}', round_even(COLUMNS('^(._.|in_plan_.*)$'), 0)::BIGINT), ',', ' ') AS "\1_text"
FROM items
