-- uses: labelled_lines, fact_plan_flags, early_delivery_totals, early_fact_late_plan
WITH stacked AS (
    SELECT *, quantity AS e_q, cost AS e_c FROM labelled_lines WHERE branch = 'enlarged'
    UNION ALL BY NAME
    SELECT l.*, quantity AS p_q, cost AS p_c, total_quantity, total_cost
    FROM labelled_lines l LEFT JOIN early_delivery_totals USING (line_id) WHERE branch = 'plan'
    UNION ALL BY NAME
    SELECT l.* REPLACE (plan_flag AS previous_period_fact_exists), f_q, f_c
    FROM labelled_lines l JOIN fact_plan_flags USING (line_id) WHERE branch = 'fact'
    UNION ALL BY NAME
    SELECT l.*, f_q_1_5, f_c_1_5 FROM labelled_lines l JOIN early_fact_late_plan USING (line_id) WHERE branch = 'fact'
),
summed AS (
    SELECT contractor_name, division, year_label, site_name, doc_date, procurement_plan_type, construction_name,
        enlarged_nomenclature, measure, month_name, month_number, nomenclature, reserve_document, item_type,
        if(previous_period_fact_exists = '', 'Нет', previous_period_fact_exists) AS previous_period_fact_exists,
        planned, directory_label, coalesce(enlarged_nomenclature || ' ' || measure, measure, 'пусто') AS item_label,
        coalesce(round(sum(COLUMNS('^([epf]_[qc]|total_.*|f_._1_5)$')::DECIMAL(24, 6)), 3), 0)::DOUBLE
    FROM stacked GROUP BY ALL
)
SELECT * EXCLUDE (total_quantity, total_cost, f_q_1_5, f_c_1_5), total_quantity, total_cost, f_q_1_5, f_c_1_5,
    if(p_c = 0, 0, 1) AS p_c_n,
    if(previous_period_fact_exists = 'Нет', f_q, 0) AS f_q_2, if(previous_period_fact_exists = 'Нет', f_c, 0) AS f_c_2,
    if(e_q = 0, p_q, e_q) AS e_p_q, if(e_c = 0, p_c, e_c) AS e_p_c
FROM summed
