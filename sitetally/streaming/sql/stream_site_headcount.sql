-- uses: gate_event_extract
SELECT coalesce(trim(string_split(path, '/')[1], ' '), 'Unknown') AS site, moment::DATE AS shift_date,
    if(hour(moment) <= 16, 'Morning', 'Evening') AS shift, count(*) AS entry_count,
    count(DISTINCT person_id) AS headcount
FROM gate_event_extract WHERE direction = 'in' GROUP BY ALL
