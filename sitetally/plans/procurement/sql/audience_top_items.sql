-- uses: audience_report_base
WITH items AS (
    SELECT audience, item_label, round(sum(COLUMNS('_(c|cost)$')), 2)::DOUBLE FROM audience_report_base GROUP BY ALL
)
SELECT audience, (row_number() OVER (PARTITION BY audience ORDER BY e_c DESC, item_label))::INT AS item_rank,
    item_label, e_c, p_c, in_plan_cost, off_plan_cost
FROM items QUALIFY item_rank <= 10
