WITH grouped AS (
    SELECT person_id, position_name,
        (SELECT arg_min(label, rule_rank)
            FROM (SELECT label, rule_rank, unnest(keywords) AS keyword FROM label_rules WHERE rule_set = 'staff')
            WHERE contains(lower(position_name), keyword)) AS keyword_group,
        (SELECT first(g.name ORDER BY p.entry_id)
            FROM ref_entries p LEFT JOIN ref_entries g ON g.entry_id = p.parent_id
            WHERE p.kind = 'profession' AND p.name = lower(position_name)) AS directory_group
    FROM badge_holders
)
SELECT *, if(directory_group <> '', directory_group, keyword_group) AS staff_group FROM grouped
