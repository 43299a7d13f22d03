-- uses: labelled_lines, plan_fact_mart
SELECT branch AS target, count(line_id) AS source_rows, count(line_id) AS stored_rows,
    count(line_id) - count(directory_label) AS unlabelled_rows,
    coalesce(round(sum(cost::DECIMAL(20, 6)), 2), 0)::DOUBLE AS stored_cost
FROM (VALUES ('enlarged'), ('plan'), ('fact')) branches(branch) LEFT JOIN labelled_lines USING (branch)
GROUP BY ALL
UNION ALL
SELECT 'mart', (SELECT count(*) FROM labelled_lines), count(*), count(*) - count(directory_label),
    coalesce(round(sum((e_c + p_c + f_c)::DECIMAL(20, 3)), 2), 0)::DOUBLE
FROM plan_fact_mart
