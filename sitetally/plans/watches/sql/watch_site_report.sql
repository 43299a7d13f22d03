-- uses: watch_report_base
WITH figures AS (
    SELECT project, coalesce(max(devices), 0) AS devices, sum(not_returned)::BIGINT AS not_returned,
        coalesce(sum(no_bumper), 0)::BIGINT AS no_bumper, coalesce(max(damaged), 0) AS damaged,
        coalesce(max(lost), 0) AS lost, count(assign_time) AS issued,
        greatest(coalesce(sum(has_smartwatch), 0) - issued, 0)::BIGINT AS absent
    FROM watch_report_base WHERE dt = '2026-01-14' AND project IS NOT NULL GROUP BY project
)
SELECT *, devices - not_returned - damaged - lost - issued - absent AS unclaimed FROM figures
