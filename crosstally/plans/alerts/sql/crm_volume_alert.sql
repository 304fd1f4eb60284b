SELECT 'count_rows' AS metric,
       count(*) FILTER (date = DATE '2024-03-13') AS yesterday,
       count(*) FILTER (date = DATE '2024-03-14') AS today,
       round(today / nullif(yesterday, 0) * 100 * 10) / 10 AS diff,
       CASE WHEN diff IS NULL THEN 'no_baseline' WHEN diff < 70 THEN 'drop' ELSE 'ok' END AS status,
       CASE WHEN status = 'drop'
            THEN 'Yesterday''s CRM export has ' || printf('%.1f%%', diff)
              || ' of the rows of the day before. Please check the integration.' END AS message
FROM crm_export
