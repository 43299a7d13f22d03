-- uses: procurement_lines
SELECT branch, line_id, site_name IS NULL AS site_missing, month_name IS NULL AS month_missing
FROM procurement_lines WHERE site_name IS NULL OR month_name IS NULL
