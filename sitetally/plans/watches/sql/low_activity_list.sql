-- uses: low_activity_shifts
WITH wrapped AS (
    SELECT *,
        coalesce(array_to_string(list_transform(
            regexp_extract_all(COLUMNS('^(full_name|profession)$'), '[^\t-\r\x{85}\p{Z}]+'),
            lambda word, i: CASE WHEN i = 1 THEN '' WHEN i % 2 = 0 THEN ' ' ELSE chr(10) END || word
        ), ''), '') AS "\1_text",
        (TIME '00:00:00' + to_seconds(COLUMNS('^(work|move|break)_s$')))::VARCHAR AS "\1_time"
    FROM low_activity_shifts WHERE dt = '2026-01-14' AND project IS NOT NULL AND full_name IS NOT NULL
)
SELECT project, dt, full_name_text AS name_text, division AS org, manager, profession_text, shift,
    work_time, move_time, break_time, work_pct, move_pct, break_pct, work_pct + move_pct + break_pct AS sum_pct
FROM wrapped
