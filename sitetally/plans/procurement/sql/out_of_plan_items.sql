-- uses: exact_report_base
WITH items AS (
    SELECT item_label, sum(off_plan_cost)::DOUBLE AS off_plan_cost, sum(off_plan_qty)::DOUBLE AS off_plan_qty
    FROM exact_report_base GROUP BY ALL
)
SELECT *, replace(format('{:,} ₽', round_even(off_plan_cost, 0)::BIGINT), ',', ' ') AS cost_text,
    replace(format('{:,}', round_even(off_plan_qty, 0)::BIGINT), ',', ' ') AS qty_text
FROM items WHERE abs(off_plan_cost) > 0.005 OR abs(off_plan_qty) > 0.005
