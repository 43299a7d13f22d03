SELECT start_date::DATE AS dt,
    CASE WHEN employee_id IS NULL THEN 'no_employee' WHEN start_date IS NULL THEN 'no_date'
        WHEN (activity_type IN ('Break', 'Movements', 'Work')) IS NOT TRUE THEN 'other_type'
        WHEN regexp_full_match(activity_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') IS NOT TRUE THEN 'unreadable'
        WHEN EXISTS (
            SELECT * FROM watch_assignments a
            WHERE a.employee_id = r.employee_id AND assign_time::DATE = start_date::DATE
        ) THEN 'kept'
        ELSE 'no_handout' END AS outcome,
    count(*) AS readings
FROM watch_readings r GROUP BY ALL
