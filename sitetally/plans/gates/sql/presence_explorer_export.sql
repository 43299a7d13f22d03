-- uses: presence_load, staff_categories
WITH pieces AS (
    SELECT *, list_transform(string_split(coalesce(path, '') || '//', '/'), lambda level: trim(level, ' ')) AS levels
    FROM presence_load WHERE day_flag = 'Yesterday'
),
own AS (SELECT unnest(keywords) AS keyword FROM label_rules WHERE rule_set = 'company' AND label = 'own')
SELECT first_event_id, piece, levels[1] AS site, levels[2] AS company, levels[3] AS section, full_name, outstaff,
    position_name, staff_group,
    CASE WHEN EXISTS (SELECT * FROM own WHERE contains(lower(levels[2]), keyword)) THEN 'Собственные силы'
        WHEN outstaff = 'Да' THEN 'Аутстаферы' ELSE 'Субподряд' END AS group_type,
    shift, work_date, strftime(work_date, '%d.%m.%y') AS day_text,
    coalesce(ends_with(path, 'Уволенные'), false) AS dismissed,
    entry_time - INTERVAL 3 HOUR AS entry_shown, exit_time - INTERVAL 3 HOUR AS exit_shown,
    error, error <> '' AS failed, duration, average_hour
FROM pieces LEFT JOIN (SELECT DISTINCT position_name, staff_group FROM staff_categories) USING (position_name)
