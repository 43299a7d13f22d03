-- The lines of all three sources with their dictionary names.
WITH stacked AS (
    SELECT 'enlarged' AS branch, 'enlarged' AS rule_set, l.*, replace(p.name, ' г.', '') AS year_text,
        string_split(division, ';')[1] AS rule_division
    FROM enlarged_plan_lines l LEFT JOIN ref_entries p ON p.entry_id = l.period_id
    UNION ALL BY NAME
    SELECT 'plan' AS branch, 'order' AS rule_set, *, internal_order AS reserve_document,
        report_period_year::VARCHAR AS year_text, division AS rule_division
    FROM order_plan_lines
    UNION ALL BY NAME
    SELECT 'fact' AS branch, 'order' AS rule_set, *, provision_year::VARCHAR AS year_text, division AS rule_division
    FROM order_fact_lines
)
SELECT l.* REPLACE (if(isnan(quantity), NULL, quantity) AS quantity, if(isnan(cost), NULL, cost) AS cost),
    c.name AS contractor_name, s.name AS site_name, o.name AS construction_name, g.name AS enlarged_nomenclature,
    u.name AS measure, m.name AS month_name, t.name AS item_type,
    list_position(['Январь', 'Февраль', 'Март', 'Апрель', 'Май', 'Июнь', 'Июль', 'Август', 'Сентябрь', 'Октябрь',
        'Ноябрь', 'Декабрь'], m.name) AS month_number,
    coalesce(year_text || ' год', '') AS year_label
FROM stacked l
LEFT JOIN ref_entries c ON c.entry_id = l.organization_id
LEFT JOIN ref_entries s ON s.entry_id = l.site_id
LEFT JOIN ref_entries o ON o.entry_id = l.construction_object_id
LEFT JOIN ref_entries g ON g.entry_id = l.nomenclature_id
LEFT JOIN ref_entries u ON u.entry_id = l.measure_unit_id
LEFT JOIN ref_entries m ON m.entry_id = l.month_id
LEFT JOIN ref_entries t ON t.entry_id = l.inventory_item_type_id
