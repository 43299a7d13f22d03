-- uses: shift_day_load
SELECT full_name, outstaff, position_name, function_name, path, shift_date::VARCHAR AS date_text, shift,
    coalesce(strftime(entry_time, '%Y-%m-%d %H:%M:%S'), '-') AS entry_text,
    coalesce(strftime(exit_time, '%Y-%m-%d %H:%M:%S'), '-') AS exit_text,
    coalesce(error, 'None') AS error, day_flag, duration, coalesce(average_hour::VARCHAR, 'None') AS average_hour
FROM shift_day_load
