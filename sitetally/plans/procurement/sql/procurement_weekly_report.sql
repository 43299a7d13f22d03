-- uses: exact_report_base
WITH totals AS (
    SELECT coalesce(round_even(round(sum(COLUMNS('_(c|cost)$')), 2), 0), 0)::BIGINT
    FROM (SELECT *, in_plan_cost + off_plan_cost AS fact_cost FROM exact_report_base)
)
SELECT *,
    if(e_c = 0, 0, round_even(100 * (p_c - e_c) / e_c, 0))::BIGINT AS order_diff_pct,
    if(p_c = 0, 0, round_even(100 * (in_plan_cost - p_c) / p_c, 0))::BIGINT AS fact_diff_pct,
    replace(format('{:,}₽', COLUMNS('^(._c|.*_plan_cost)$')), ',', ' ') AS "\1_text"
FROM totals
