-- uses: vehicle_order_load
WITH tidy AS (
    SELECT string_split(workbook, '/')[3] AS export_date,
        coalesce(nullif(trim(COLUMNS('^(customer|ownership|reject_reason)$'), ' '), ''), 'Unknown'), COLUMNS('_count$')
    FROM vehicle_order_load
    WHERE coalesce(open_count, assigned_count, rejected_count, done_count, total_count) IS NOT NULL
),
levels AS (
    SELECT * REPLACE (if(by_customer, customer, NULL) AS customer, if(by_ownership, ownership, NULL) AS ownership)
    FROM tidy, (VALUES (true, true), (true, false), (false, true), (false, false)) AS kept(by_customer, by_ownership)
    WHERE export_date IS NOT NULL
),
weighed AS (
    SELECT *, round(sum(rejected_count) OVER (PARTITION BY export_date, customer, ownership, reject_reason), 3) AS weight
    FROM levels
),
totals AS (
    SELECT export_date, customer, ownership, coalesce(round(sum(COLUMNS('_count$')), 3), 0),
        first(reject_reason ORDER BY weight DESC, reject_reason) FILTER (weight > 0) AS top_reason
    FROM weighed GROUP BY export_date, customer, ownership
)
SELECT * EXCLUDE top_reason, 100 * rejected_count / nullif(total_count, 0) AS rejected_pct, top_reason FROM totals
