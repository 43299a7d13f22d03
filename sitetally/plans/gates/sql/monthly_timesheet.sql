-- uses: presence_load
SELECT full_name, date_trunc('month', work_date)::DATE AS month_start,
    count(DISTINCT work_date) FILTER (length > 0) AS days_present,
    coalesce(sum(length) FILTER (shift = 'Дневная'), 0)::BIGINT AS day_seconds,
    coalesce(sum(length) FILTER (shift = 'Ночная'), 0)::BIGINT AS night_seconds,
    count(*) FILTER (error = 'No entry') AS no_entry_count, count(*) FILTER (error = 'No exit') AS no_exit_count
FROM (SELECT *, date_sub('second', entry_time, exit_time) AS length FROM presence_load)
GROUP BY ALL
