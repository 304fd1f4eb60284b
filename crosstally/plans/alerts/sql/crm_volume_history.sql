WITH calendar AS (
    SELECT unnest(generate_series(min(date) + 1, max(date), INTERVAL 1 DAY))::DATE AS checked
    FROM crm_export
), pairs AS (
    SELECT checked AS date,
           (SELECT count(*) FROM crm_export AS crm WHERE crm.date = checked - 1) AS yesterday,
           (SELECT count(*) FROM crm_export AS crm WHERE crm.date = checked) AS today
    FROM calendar
)
SELECT *, round(today / nullif(yesterday, 0) * 100 * 10) / 10 AS diff,
       CASE WHEN diff IS NULL THEN 'no_baseline' WHEN diff < 70 THEN 'drop' ELSE 'ok' END AS status
FROM pairs
