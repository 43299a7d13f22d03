-- uses: presence_load
SELECT first_event_id, piece, full_name, coalesce(position_name, 'None') AS position_name,
    coalesce(path, 'None') AS path, work_date::VARCHAR AS date_text, shift,
    coalesce(strftime(entry_time, '%Y-%m-%dT%H:%M:%S+03:00'), 'nan') AS entry_text,
    coalesce(strftime(exit_time, '%Y-%m-%dT%H:%M:%S+03:00'), 'nan') AS exit_text,
    error, day_flag, coalesce(duration, 'None') AS duration
FROM presence_load
