-- uses: entry_exit_pairs
WITH cut AS (
    SELECT *, if(entry_time::DATE <> exit_time::DATE, (entry_time::DATE + 1)::TIMESTAMP, NULL) AS midnight
    FROM entry_exit_pairs
),
pieces AS (
    SELECT 1 AS piece, * REPLACE (coalesce(midnight, exit_time) AS exit_time) FROM cut
    UNION ALL
    SELECT 2, * REPLACE (midnight AS entry_time) FROM cut WHERE midnight IS NOT NULL
)
SELECT first_event_id, piece, full_name, outstaff, position_name, path,
    coalesce(entry_time, exit_time)::DATE AS work_date,
    if(entry_time::TIME BETWEEN '06:30:00' AND '18:30:00', 'Дневная', 'Ночная') AS shift, entry_time, exit_time,
    CASE WHEN entry_time IS NULL THEN 'No entry' WHEN exit_time IS NULL THEN 'No exit' ELSE '' END AS error,
    strftime(TIMESTAMP '2000-01-10' + (exit_time - entry_time), '%H:%M') AS duration,
    if(entry_time::DATE = '2025-12-31', 'Yesterday', 'Not yesterday') AS day_flag,
    avg(epoch_us(exit_time) - epoch_us(entry_time)) OVER () / 3600e6 AS average_hour
FROM pieces
