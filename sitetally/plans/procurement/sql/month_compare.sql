-- uses: exact_report_base
WITH months AS (
    SELECT month_number, month_name,
        coalesce(nullif(round(sum(COLUMNS('_c$')), 2), 0)::DOUBLE, 0.001),
        nullif(round(sum(COLUMNS('_cost$')), 2), 0)::DOUBLE
    FROM exact_report_base WHERE month_number IS NOT NULL GROUP BY ALL
)
SELECT *,
    list_transform([COLUMNS('^(.*_c|.*_cost)$')], lambda v: CASE
        WHEN v >= 1e9 THEN round_even(v / 1e9, 0)::BIGINT || chr(10) || 'млрд'
        WHEN v >= 1e6 THEN round_even(v / 1e6, 0)::BIGINT || chr(10) || 'млн'
        WHEN v >= 1e3 THEN round_even(v / 1e3, 0)::BIGINT || chr(10) || 'тыс'
        ELSE round_even(v, 0)::BIGINT::VARCHAR END)[1] AS "\1_label"
FROM months
