WITH known AS (
    SELECT checks.date, checks.diff AS final_diff,
           count(*) FILTER (crm.date = checks.date) AS today,
           count(*) FILTER (crm.date = checks.date - 1) AS yesterday
    FROM {{ crm_volume_history }} AS checks
    LEFT JOIN crm_export AS crm
      ON crm.date BETWEEN checks.date - 1 AND checks.date
     AND crm.exported_at < checks.date + INTERVAL 30 HOUR
    GROUP BY ALL
)
SELECT date, round(today / nullif(yesterday, 0) * 100 * 10) / 10 AS morning_diff, final_diff,
       CASE WHEN morning_diff < 70 AND final_diff < 70 THEN 'confirmed'
            WHEN morning_diff < 70 THEN 'false_alarm'
            WHEN final_diff < 70 THEN 'missed'
            ELSE 'quiet' END AS outcome
FROM known
