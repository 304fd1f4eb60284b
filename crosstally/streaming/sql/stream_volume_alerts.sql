WITH counts AS (
    SELECT date_trunc('hour', exported_at) AS began, count(*) AS n FROM crm_export GROUP BY ALL
)
SELECT earlier.began + INTERVAL 24 HOUR AS hour_start, earlier.n AS baseline_rows,
       coalesce(later.n, 0) AS row_count, round(row_count / baseline_rows * 100 * 10) / 10 AS diff
FROM counts AS earlier LEFT JOIN counts AS later ON later.began = earlier.began + INTERVAL 24 HOUR
WHERE hour_start <= (SELECT max(began) FROM counts) AND diff < 70
