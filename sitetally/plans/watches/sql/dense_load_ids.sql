SELECT row_number() OVER (ORDER BY dt DESC NULLS LAST, employee_id NULLS LAST, assign_time NULLS LAST) - 1 AS row_id,
    dt, employee_id, assign_time
FROM (SELECT DISTINCT *, assign_time::DATE AS dt FROM watch_assignments)
