WITH RECURSIVE below AS (
    SELECT unit_id, name AS root_name, 0 AS depth, NULL::VARCHAR AS path
    FROM org_units WHERE unit_id = parent_id AND name IN ('Staff', 'Contractors')
    UNION ALL
    SELECT u.unit_id, root_name, depth + 1, if(depth = 0, u.name, path || ' / ' || u.name)
    FROM org_units u JOIN below b ON u.parent_id = b.unit_id AND u.unit_id <> b.unit_id
)
SELECT * FROM below WHERE depth > 0
