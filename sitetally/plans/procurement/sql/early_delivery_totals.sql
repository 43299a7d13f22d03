-- uses: procurement_lines
WITH deliveries AS (SELECT * FROM procurement_lines WHERE branch = 'fact'),
monthly AS (SELECT reserve_document, nomenclature, month_number, count(*) AS lines FROM deliveries GROUP BY ALL),
early AS (
    SELECT p.line_id, p.reserve_document, coalesce(sum(f.lines), 0)::BIGINT AS early_lines
    FROM procurement_lines p
    SEMI JOIN (SELECT * FROM procurement_lines WHERE branch = 'enlarged') e USING (contractor_name, site_name)
    LEFT JOIN monthly f ON f.reserve_document = p.reserve_document AND f.nomenclature = p.nomenclature
        AND f.month_number <= 5 AND f.month_number < p.month_number
    WHERE p.branch = 'plan'
    GROUP BY ALL
),
whole_orders AS (
    SELECT reserve_document, sum(quantity::DECIMAL(20, 6)) AS quantity, sum(cost::DECIMAL(20, 6)) AS cost
    FROM deliveries GROUP BY ALL
)
SELECT line_id, early_lines, coalesce(round(early_lines * quantity, 3), 0)::DOUBLE AS total_quantity,
    coalesce(round(early_lines * cost, 3), 0)::DOUBLE AS total_cost
FROM early LEFT JOIN whole_orders USING (reserve_document)
