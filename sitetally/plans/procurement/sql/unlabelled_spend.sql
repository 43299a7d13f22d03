-- uses: labelled_lines
WITH cases AS (
    SELECT rule_set, contractor_name, site_name, procurement_plan_type, construction_name, rule_division,
        count(*) AS lines, coalesce(round(sum(cost::DECIMAL(20, 6)), 2), 0)::DOUBLE AS cost
    FROM labelled_lines WHERE directory_label IS NULL GROUP BY ALL
),
folded_cases AS (
    SELECT cases AS written, rule_set, lower(trim(COLUMNS('_name$|_type$|_division$'), ' ')) FROM cases
),
folded_rules AS (
    SELECT rule_set, rule_rank, label, object_null_ok, division_null_ok,
        lower(trim(COLUMNS(['contractor', 'site', 'division_not']), ' ')),
        list_transform(COLUMNS(['plan_types', 'objects', 'divisions']), lambda text: lower(trim(text, ' ')))
    FROM label_rules
),
suggested AS (
    SELECT written, arg_min(label, rule_rank) AS near_label
    FROM folded_cases c
    LEFT JOIN folded_rules r ON r.rule_set = c.rule_set
        AND (contractor IS NULL OR contractor = contractor_name)
        AND (site IS NULL OR site = site_name)
        AND (plan_types IS NULL OR list_contains(plan_types, procurement_plan_type))
        AND (objects IS NULL OR if(construction_name IS NULL, object_null_ok, list_has(objects, construction_name)))
        AND (divisions IS NULL OR if(rule_division IS NULL, division_null_ok, list_has(divisions, rule_division)))
        AND (division_not IS NULL OR division_not <> rule_division)
    GROUP BY written
)
SELECT written.*, near_label FROM suggested
