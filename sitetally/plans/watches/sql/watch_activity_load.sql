WITH readings AS (
    SELECT employee_id, start_date::DATE AS dt, activity_type, epoch(try_cast(activity_time AS TIME))::BIGINT AS shown
    FROM watch_readings WHERE regexp_full_match(activity_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
),
counted AS (
    SELECT a.*,
        coalesce(max(shown - 3070 * (shown > 21600)::INT) FILTER (activity_type = 'Break'), 0) AS break_s,
        coalesce(max(shown - 350 * (shown > 21600)::INT) FILTER (activity_type = 'Movements'), 0) AS move_s,
        coalesce(max(shown - 180 * (shown > 21600)::INT) FILTER (activity_type = 'Work'), 0) AS work_s
    FROM watch_assignments a LEFT JOIN readings r ON r.employee_id = a.employee_id AND r.dt = a.assign_time::DATE
    GROUP BY ALL
)
SELECT assign_time::DATE AS dt, employee_id, name AS full_name, if(has_smartwatch, 1, 0) AS has_smartwatch,
    profession, project, division, assign_time, return_time, shift, manager, break_s, move_s, work_s, total_s,
    coalesce(round_even(100 * COLUMNS('^(.*)_s$') / nullif(total_s, 0), 0), 0)::INT AS "\1_pct"
FROM (SELECT *, break_s + move_s + work_s AS total_s FROM counted) LEFT JOIN employees USING (employee_id)
