WITH loaded AS (
    SELECT * FROM analytics_history WHERE date < DATE '2024-03-14'
    UNION ALL
    SELECT * FROM {{ ingest_daily_conversions }}
)
SELECT *, coalesce(abs(rtrim(ads_vs_crm, '%')::DOUBLE) > 10, false) AS flagged,
       (SELECT status FROM {{ crm_volume_alert }}) AS volume_status
FROM (WITH analytics_history AS (FROM loaded) FROM {{ reconcile_deals }})
WHERE date = DATE '2024-03-14'
