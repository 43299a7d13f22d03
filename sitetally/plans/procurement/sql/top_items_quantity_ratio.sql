-- uses: exact_report_base, top_items_by_cost
WITH items AS (SELECT item_label, sum(COLUMNS('_(q|qty)$'))::DOUBLE FROM exact_report_base GROUP BY ALL)
SELECT item_rank, item_label, p_q,
    CASE WHEN p_q <> 0 THEN least(100 * e_q / p_q, 300) WHEN e_q > 0 THEN 300 END AS e_q_pct,
    CASE WHEN p_q <> 0 THEN least(100 * in_plan_qty / p_q, 300) WHEN in_plan_qty > 0 THEN 300 END AS in_plan_pct,
    CASE WHEN p_q <> 0 THEN least(100 * off_plan_qty / p_q, 300) WHEN off_plan_qty > 0 THEN 300 END AS off_plan_pct
FROM top_items_by_cost JOIN items USING (item_label)
