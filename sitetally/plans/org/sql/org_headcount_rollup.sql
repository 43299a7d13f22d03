-- uses: org_unit_paths, unit_ancestors
SELECT p.unit_id, depth, count(DISTINCT a.unit_id) AS subtree_units,
    count(person_id) FILTER (org_id = p.unit_id) AS direct_holders, count(person_id) AS total_holders,
    count(*) FILTER (has_smartwatch) AS watch_holders
FROM org_unit_paths p
JOIN unit_ancestors a ON a.ancestor = p.unit_id
LEFT JOIN badge_holders ON org_id = a.unit_id
LEFT JOIN employees USING (employee_id)
GROUP BY ALL
