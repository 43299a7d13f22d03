-- uses: gate_event_extract
WITH sequenced AS (
    SELECT *, lag(direction) OVER person AS before,
        if(direction = 'in' AND lead(direction) OVER person = 'out', lead(event_id) OVER person, NULL) AS partner
    FROM gate_event_extract
    WHERE system_name = 'home' AND territory_type = 'Perimeter' AND full_name IS NOT NULL
    WINDOW person AS (PARTITION BY full_name ORDER BY moment, event_id)
)
SELECT a.event_id AS first_event_id, x.event_id AS exit_event_id, a.full_name, a.outstaff,
    coalesce(a.position_name, x.position_name) AS position_name, coalesce(a.path, x.path) AS path,
    if(a.direction = 'in', a.moment, NULL) AS entry_time, x.moment AS exit_time
FROM sequenced a LEFT JOIN sequenced x ON x.event_id = if(a.direction = 'out', a.event_id, a.partner)
WHERE a.direction = 'in' OR a.before IS DISTINCT FROM 'in'
