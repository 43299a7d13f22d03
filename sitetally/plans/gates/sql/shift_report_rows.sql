-- uses: shift_day_load, staff_categories
WITH days AS (
    SELECT *, string_split(path, '/') AS levels, coalesce(levels[2], '') AS company
    FROM shift_day_load WHERE day_flag = 'Yesterday'
),
companies AS (SELECT label, rule_rank, unnest(keywords) AS keyword FROM label_rules WHERE rule_set = 'company')
SELECT full_name, outstaff, position_name, function_name, path, shift, shift_date, trim(levels[1], ' ') AS site,
    company, coalesce(array_to_string(levels[3:7], '//'), '') AS section, staff_group,
    CASE (SELECT arg_min(label, rule_rank) FROM companies WHERE contains(lower(company), keyword))
        WHEN 'own' THEN 'Собственные силы' WHEN 'outstaff' THEN 'Аутстаферы' ELSE 'Субподряд' END AS group_type,
    ends_with(path, 'Уволенные') AS dismissed,
    entry_time - INTERVAL 3 HOUR AS entry_shown, exit_time - INTERVAL 3 HOUR AS exit_shown,
    strftime(entry_shown, '%Y-%m-%d %H:%M:%S / ') || strftime(exit_shown, '%Y-%m-%d %H:%M:%S') AS pass_text,
    if(entry_time IS NULL, 'Не прошли проверку', 'Есть вход') AS entry_status,
    if(exit_time IS NULL, 'Не прошли проверку', 'Есть выход') AS exit_status,
    error, error IS NOT NULL AS failed, year(entry_time)::INT AS entry_year,
    strftime(shift_date, '%d.%m.%y') AS day_text, duration, average_hour
FROM days LEFT JOIN (SELECT DISTINCT position_name, staff_group FROM staff_categories) USING (position_name)
