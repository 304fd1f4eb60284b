SELECT *, rank() OVER (PARTITION BY measure ORDER BY amount DESC) AS place
FROM (
    SELECT 'crm_deals' AS measure, hostname, date, crm_deals::DOUBLE AS amount FROM {{ crm_totals }}
    UNION ALL
    SELECT 'deals_without_gclid', hostname, date, deals_without_gclid FROM {{ crm_totals }}
    UNION ALL
    SELECT 'ga_deals', hostname, date, ga_deals FROM {{ analytics_totals }}
    UNION ALL
    SELECT 'ads_deals', hostname, date, round(ads_deals, 6) FROM {{ ads_by_site_day }}
)
WHERE amount IS NOT NULL
