-- uses: procurement_lines
SELECT line_id, reserve_document, month_number, coalesce(quantity, 0) AS f_q_1_5, coalesce(cost, 0) AS f_c_1_5
FROM procurement_lines
WHERE branch = 'fact' AND month_number <= 5 AND reserve_document IN (
    SELECT reserve_document FROM procurement_lines WHERE branch = 'plan' AND month_number >= 6
    GROUP BY reserve_document, month_number HAVING round(sum(cost::DECIMAL(20, 6)), 2) > 0
)
