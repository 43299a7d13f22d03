-- uses: labelled_lines
WITH in_units AS (
    SELECT *, (cost::DECIMAL(24, 2) * 100)::HUGEINT AS cents, (quantity::DECIMAL(24, 3) * 1000)::HUGEINT AS amount,
        coalesce(nomenclature IS NOT NULL AND measure IS NOT NULL AND cents IS NOT NULL AND amount != 0, false) AS priced
    FROM labelled_lines WHERE branch IN ('plan', 'fact')
),
items AS (
    SELECT year_text, directory_label, priced, nomenclature, measure,
        coalesce(sum(amount) FILTER (branch = 'plan'), 0) AS pq, coalesce(sum(cents) FILTER (branch = 'plan'), 0) AS pc,
        coalesce(sum(amount) FILTER (branch = 'fact'), 0) AS fq, coalesce(sum(cents) FILTER (branch = 'fact'), 0) AS fc
    FROM in_units GROUP BY ALL
),
valued AS (
    SELECT *, if(priced AND pq > 0, pq, NULL) AS divisor, abs(fq * pc) // divisor AS cut,
        2 * (abs(fq * pc) % divisor) AS rest,
        sign(fq * pc) * (cut + (rest > divisor OR rest = divisor AND cut % 2 = 1)::INT) AS v
    FROM items
),
in_cents AS (
    SELECT year_text, directory_label, sum(pc) AS ordered_cost, sum(fc) AS delivered_cost,
        sum(v - pc) AS quantity_effect, sum(fc - v) AS price_effect,
        sum(fc - pc) FILTER (priced AND pq <= 0) AS unordered_effect, sum(fc - pc) FILTER (NOT priced) AS unpriced_effect
    FROM valued GROUP BY ALL
)
SELECT year_text, directory_label, (coalesce(COLUMNS('_(cost|effect)$'), 0)::DECIMAL(30, 0) * 0.01)::DECIMAL(24, 2)
FROM in_cents
