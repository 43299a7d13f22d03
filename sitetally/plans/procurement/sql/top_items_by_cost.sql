-- uses: exact_report_base
WITH items AS (SELECT item_label, round(sum(COLUMNS('_(c|cost)$')), 2)::DOUBLE FROM exact_report_base GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY e_c DESC, item_label))::INT AS item_rank, item_label,
    replace(item_label, ' ', chr(10)) AS axis_label, e_c, p_c, in_plan_cost, off_plan_cost
FROM items QUALIFY item_rank <= 10
