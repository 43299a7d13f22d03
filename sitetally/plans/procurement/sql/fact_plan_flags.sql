WITH flags AS (
    SELECT DISTINCT internal_order, nomenclature, previous_period_fact_exists AS plan_flag FROM order_plan_lines
)
SELECT line_id, plan_flag, internal_order IS NOT NULL AS matched,
    if(NOT isnan(quantity), quantity, 0) AS f_q, if(NOT isnan(cost), cost, 0) AS f_c
FROM order_fact_lines f LEFT JOIN flags p ON p.internal_order = f.reserve_document AND p.nomenclature = f.nomenclature
