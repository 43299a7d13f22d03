-- uses: rule_matches
SELECT rule_rank, rule_set, r.label, count(line_id) AS matched_lines, count(line_id) FILTER (wins) AS won_lines,
    CASE WHEN matched_lines = 0 THEN 'unused' WHEN won_lines = 0 THEN 'shadowed' ELSE 'active' END AS rule_state
FROM label_rules r LEFT JOIN rule_matches USING (rule_rank)
WHERE rule_set IN ('order', 'enlarged')
GROUP BY rule_rank, rule_set, r.label
