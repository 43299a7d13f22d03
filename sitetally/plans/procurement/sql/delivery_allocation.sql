-- uses: procurement_lines
WITH dated AS (
    SELECT branch, line_id, reserve_document, nomenclature, 12 * try_cast(year_text AS BIGINT) + month_number AS period,
        coalesce(quantity, 0)::DECIMAL(24, 3) AS quantity
    FROM procurement_lines
    WHERE reserve_document IS NOT NULL AND nomenclature IS NOT NULL AND period IS NOT NULL
),
queued AS (
    SELECT *, sum(quantity) OVER (PARTITION BY reserve_document, nomenclature ORDER BY period, line_id) AS needed
    FROM dated WHERE branch = 'plan' AND quantity > 0
),
monthly AS (
    SELECT reserve_document, nomenclature, period, sum(quantity) AS quantity,
        sum(sum(quantity)) OVER (PARTITION BY reserve_document, nomenclature ORDER BY period) AS so_far
    FROM dated WHERE branch = 'fact' GROUP BY reserve_document, nomenclature, period
),
served AS (
    SELECT o.line_id, o.quantity AS ordered, o.needed - o.quantity AS ahead,
        coalesce(sum(d.quantity) FILTER (d.period < o.period), 0) AS early,
        coalesce(sum(d.quantity) FILTER (d.period <= o.period), 0) AS by_due,
        coalesce(sum(d.quantity), 0) AS in_all,
        min(d.period - o.period) FILTER (d.so_far >= o.needed) AS delay
    FROM queued o LEFT JOIN monthly d USING (reserve_document, nomenclature)
    GROUP BY ALL
)
SELECT line_id, ordered AS ordered_qty,
    least(greatest(early - ahead, 0), ordered)::DECIMAL(24, 3) AS early_qty,
    least(greatest(by_due - ahead, 0), ordered)::DECIMAL(24, 3) AS by_due_qty,
    least(greatest(in_all - ahead, 0), ordered)::DECIMAL(24, 3) AS delivered_qty,
    (ordered - delivered_qty)::DECIMAL(24, 3) AS open_qty,
    if(open_qty = 0, delay, NULL)::BIGINT AS delay_months
FROM served
