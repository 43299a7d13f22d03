-- Every unit with itself and each unit on its chain of parents.
WITH RECURSIVE chain AS (
    SELECT unit_id, unit_id AS ancestor, parent_id FROM org_units
    UNION
    SELECT c.unit_id, u.unit_id, u.parent_id FROM chain c JOIN org_units u ON u.unit_id = c.parent_id
)
SELECT * FROM chain
