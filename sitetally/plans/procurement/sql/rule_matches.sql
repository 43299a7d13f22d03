-- Every line with every rule that matches it.
-- uses: procurement_lines
SELECT branch, line_id, rule_rank, label, rule_rank = min(rule_rank) OVER (PARTITION BY branch, line_id) AS wins
FROM procurement_lines JOIN label_rules USING (rule_set)
WHERE (contractor IS NULL OR contractor = contractor_name)
    AND (site IS NULL OR site = site_name)
    AND (plan_types IS NULL OR list_contains(plan_types, procurement_plan_type))
    AND (objects IS NULL OR if(construction_name IS NULL, object_null_ok, list_contains(objects, construction_name)))
    AND (divisions IS NULL OR if(rule_division IS NULL, division_null_ok, list_contains(divisions, rule_division)))
    AND (division_not IS NULL OR division_not <> rule_division)
