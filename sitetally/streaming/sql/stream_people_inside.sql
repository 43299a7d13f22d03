-- uses: named_gate_events
SELECT person_id, event_id AS last_event_id, moment AS last_moment, territory_name, direction = 'in' AS is_inside
FROM named_gate_events
WHERE direction IS NOT NULL AND person_id IS NOT NULL AND utc_time <= loaded_at
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY utc_time DESC, event_id DESC) = 1
