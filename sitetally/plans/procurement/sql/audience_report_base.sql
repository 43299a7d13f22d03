-- Each base row once per reader group that gets it.
-- uses: exact_report_base
SELECT * FROM exact_report_base
JOIN (SELECT DISTINCT label AS audience, unnest(keywords) AS unit_group FROM label_rules WHERE rule_set = 'audience')
    USING (unit_group)
