-- uses: labelled_lines
SELECT line_id, contractor_name, site_name, doc_date, procurement_plan_type, construction_name, enlarged_nomenclature,
    measure, month_name, division, year_text, quantity, cost, directory_label
FROM labelled_lines WHERE branch = 'enlarged'
