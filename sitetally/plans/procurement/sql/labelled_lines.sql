-- The lines of all three sources with the label of the winning rule.
-- uses: procurement_lines, rule_matches
SELECT l.*, m.label AS directory_label
FROM procurement_lines l LEFT JOIN (SELECT * FROM rule_matches WHERE wins) m USING (branch, line_id)
