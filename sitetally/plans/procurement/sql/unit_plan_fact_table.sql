-- uses: exact_report_base
WITH units AS (
    SELECT unit_number, unit_group, unit_name, unit_order, (100 * round(sum(COLUMNS('_(c|cost)$')), 2))::BIGINT
    FROM exact_report_base WHERE COLUMNS('^unit_') IS NOT NULL GROUP BY ALL
)
SELECT COLUMNS('^unit_'), trunc(COLUMNS('_(c|cost)$') / 100)::BIGINT,
    if(e_c = 0, 0, round_even(100 * (p_c - e_c) / e_c, 0))::BIGINT AS order_diff_pct,
    if(in_plan_cost = 0, 0, round_even(100 * (in_plan_cost - p_c) / in_plan_cost, 0))::BIGINT AS fact_diff_pct
FROM units
