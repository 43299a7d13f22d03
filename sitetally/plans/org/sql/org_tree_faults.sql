-- uses: unit_ancestors
WITH circling AS (SELECT unit_id FROM unit_ancestors WHERE parent_id = unit_id),
unsound AS (
    SELECT unit_id,
        min(ancestor) FILTER (parent_id IS NULL OR parent_id NOT IN (SELECT unit_id FROM org_units)) AS loose_end,
        min(ancestor) FILTER (ancestor IN (SELECT unit_id FROM circling)) AS lowest
    FROM unit_ancestors GROUP BY unit_id HAVING count(*) FILTER (ancestor = parent_id) = 0
)
SELECT unit_id,
    CASE WHEN loose_end IS NOT NULL THEN 'orphan' WHEN unit_id IN (SELECT unit_id FROM circling) THEN 'in_cycle'
        ELSE 'below_cycle' END AS fault,
    coalesce(loose_end, lowest) AS cause_unit_id,
    (SELECT count(*) FROM badge_holders WHERE org_id = unit_id) AS holders
FROM unsound
