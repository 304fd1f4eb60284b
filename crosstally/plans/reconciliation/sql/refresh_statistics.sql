SELECT *
FROM {{ reconcile_deals }}
JOIN (
    SELECT hostname, date,
           CASE WHEN min(exported_at) >= TIMESTAMP '2024-03-15 06:00:00' THEN 'inserted'
                WHEN max(exported_at) >= TIMESTAMP '2024-03-15 06:00:00' THEN 'updated'
                ELSE 'kept' END AS outcome
    FROM {{ paid_site_rows }}
    GROUP BY ALL
) USING (hostname, date)
