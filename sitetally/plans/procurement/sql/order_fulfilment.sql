-- uses: procurement_lines
SELECT reserve_document AS document, nomenclature,
    count(*) FILTER (branch = 'plan') AS plan_lines, count(*) FILTER (branch = 'fact') AS fact_lines,
    coalesce(round(sum(quantity) FILTER (branch = 'plan'), 3), 0) AS ordered_qty,
    coalesce(round(sum(cost) FILTER (branch = 'plan'), 3), 0) AS ordered_cost,
    coalesce(round(sum(quantity) FILTER (branch = 'fact'), 3), 0) AS delivered_qty,
    coalesce(round(sum(cost) FILTER (branch = 'fact'), 3), 0) AS delivered_cost,
    max(doc_date) FILTER (branch = 'fact') AS last_delivery,
    CASE WHEN plan_lines = 0 THEN 'unordered' WHEN fact_lines = 0 THEN 'open'
        WHEN delivered_qty >= ordered_qty THEN 'complete' ELSE 'partial' END AS fulfilment
FROM procurement_lines
WHERE reserve_document IS NOT NULL AND nomenclature IS NOT NULL
GROUP BY reserve_document, nomenclature
