-- uses: labelled_lines
SELECT line_id, contractor_name, site_name, procurement_plan_type, construction_name, enlarged_nomenclature, measure,
    nomenclature, reserve_document, month_name, doc_date, division, item_type, previous_period_fact_exists, planned,
    year_text, quantity, cost, directory_label
FROM labelled_lines WHERE branch = 'plan'
