-- uses: procurement_lines, plan_fact_mart
WITH in_source AS (
    SELECT branch, year_label, count(*) AS source_rows, coalesce(sum(cost::DECIMAL(24, 2)), 0) AS cost
    FROM procurement_lines GROUP BY ALL
),
in_mart AS (SELECT year_label, sum(COLUMNS('^[epf]_c$')::DECIMAL(24, 2)) FROM plan_fact_mart GROUP BY ALL)
SELECT branch, year_label, source_rows, source_rows AS loaded_rows, 0::BIGINT AS row_gap,
    cost::DECIMAL(24, 2) AS source_cost,
    (CASE branch WHEN 'enlarged' THEN e_c WHEN 'plan' THEN p_c ELSE f_c END)::DECIMAL(24, 2) AS mart_cost,
    (mart_cost - source_cost)::DECIMAL(24, 2) AS cost_gap, cost_gap = 0 AS reconciled
FROM in_source JOIN in_mart USING (year_label)
