-- uses: trip_sheet_load
WITH parsed AS (
    SELECT workbook, row_no, finished_text, trim(finished_text, ' ') AS written,
        regexp_replace(written, '[0-9]', '9', 'g') AS shape,
        CASE
            WHEN shape = '99.99.9999 99:99:99' THEN try_strptime(written, '%d.%m.%Y %H:%M:%S')
            WHEN shape = '99.99.99 99:99' THEN try_strptime(written[:6] || '20' || written[7:], '%d.%m.%Y %H:%M')
            WHEN shape = '9999-99-99 99:99:99' THEN try_strptime(written, '%Y-%m-%d %H:%M:%S')
            WHEN shape IN ('9999-99-99T99:99:99+99:99', '9999-99-99T99:99:99-99:99')
                AND written[21:] <= '18:00' AND written[24:] < '60'
                THEN timezone('UTC', try_strptime(written, '%Y-%m-%dT%H:%M:%S%z')) + INTERVAL 3 HOUR
        END AS local_time
    FROM trip_sheet_load
)
SELECT workbook, row_no, finished_text,
    CASE WHEN coalesce(written, '') IN ('', '-') THEN 'missing' WHEN local_time IS NULL THEN 'invalid' ELSE 'parsed' END
        AS parse_status,
    local_time, local_time - INTERVAL 3 HOUR AS utc_time, strftime(local_time, '%Y-%m-%dT%H:%M:%S+03:00') AS iso_text,
    strftime(local_time, '%d.%m.%y') AS day_text
FROM parsed
