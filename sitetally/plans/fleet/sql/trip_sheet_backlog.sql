-- uses: trip_sheet_load, text_timestamp_parse
WITH marked AS (
    SELECT string_split(workbook, '/')[2] AS depot, trim(driver, ' ') AS driver, local_time::DATE AS finished,
        trim(handed_in_text, ' ') AS written, coalesce(written, '') IN ('', '-') AS outstanding,
        if(regexp_replace(written, '[0-9]', '9', 'g') = '99.99.9999', try_strptime(written, '%d.%m.%Y')::DATE, NULL)
            - finished AS delay
    FROM trip_sheet_load JOIN text_timestamp_parse USING (workbook, row_no)
    WHERE len(string_split(workbook, '/')) >= 3
)
SELECT depot, driver, count(*) AS trip_rows, count(*) FILTER (outstanding) AS outstanding_rows,
    count(delay) AS timed_rows, trip_rows - outstanding_rows - timed_rows AS unreadable_rows,
    avg(delay) AS mean_delay_days, max(delay)::INT AS max_delay_days,
    min(finished) FILTER (outstanding) AS oldest_outstanding
FROM marked WHERE driver <> '' GROUP BY depot, driver
