-- The report base with its measures as decimals.
-- uses: procurement_report_base
SELECT month_name, month_number, item_label, unit_number, unit_group, unit_name, unit_order,
    COLUMNS('^([ep]_[qc]|(in|off)_plan_.*)$')::DECIMAL(20, 3)
FROM procurement_report_base
