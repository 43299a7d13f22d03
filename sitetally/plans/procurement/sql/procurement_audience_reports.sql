-- uses: audience_report_base
WITH totals AS (
    SELECT audience, coalesce(round_even(round(sum(COLUMNS('_(c|cost)$')), 2), 0), 0)::BIGINT
    FROM (SELECT DISTINCT label AS audience FROM label_rules WHERE rule_set = 'audience')
    LEFT JOIN (SELECT *, in_plan_cost + off_plan_cost AS fact_cost FROM audience_report_base) USING (audience)
    GROUP BY ALL
)
SELECT *,
    if(e_c = 0, 0, round_even(100 * (p_c - e_c) / e_c, 0))::BIGINT AS order_diff_pct,
    if(p_c = 0, 0, round_even(100 * (in_plan_cost - p_c) / p_c, 0))::BIGINT AS fact_diff_pct
FROM totals
