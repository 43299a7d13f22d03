-- uses: named_gate_events
SELECT event_id, person_id, moment, utc_time, event_name, system_name, territory_name,
    CASE WHEN utc_time IS NULL THEN 'no_time' WHEN utc_time > loaded_at THEN 'clock_ahead' ELSE 'ok' END AS verdict
FROM named_gate_events
