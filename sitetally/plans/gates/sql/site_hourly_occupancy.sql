-- uses: entry_exit_pairs
SELECT coalesce(trim(string_split(path, '/')[1], ' '), 'Unknown') AS site, hour_start, count(*) AS people_inside
FROM (
    SELECT *, unnest(generate_series(date_trunc('hour', entry_time), exit_time, INTERVAL 1 HOUR)) AS hour_start
    FROM entry_exit_pairs WHERE exit_time <= entry_time + INTERVAL 24 HOUR
)
WHERE entry_time <= hour_start AND hour_start < exit_time
GROUP BY ALL
