-- uses: shift_day_incremental_merge
WITH timed AS (
    SELECT * EXCLUDE (first_batch, last_batch), TIMESTAMP '2000-01-10' + (exit_time - entry_time) AS clock
    FROM shift_day_incremental_merge
)
SELECT * EXCLUDE clock, coalesce(strftime(clock, '%H:%M'), 'нет данных') AS duration,
    if(shift_date + 1 = max(shift_date) OVER (), 'Yesterday', 'Not yesterday') AS day_flag,
    (SELECT round_even(avg(60 * hour(clock) + minute(clock)) / 60, 0)::INT FROM timed) AS average_hour
FROM timed
