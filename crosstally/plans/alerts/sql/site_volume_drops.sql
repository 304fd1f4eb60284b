WITH counts AS (
    SELECT hostname, date, count(*) AS n
    FROM {{ crm_with_hostname }}
    WHERE hostname IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
SELECT earlier.hostname, earlier.date + 1 AS date, earlier.n AS yesterday,
       coalesce(later.n, 0) AS today, round(today / yesterday * 100 * 10) / 10 AS diff
FROM counts AS earlier
LEFT JOIN counts AS later ON later.hostname = earlier.hostname AND later.date = earlier.date + 1
WHERE earlier.date < (SELECT max(date) FROM crm_export) AND diff < 70
