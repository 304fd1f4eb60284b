SELECT hostname,
       max(date) FILTER (feed = 'crm') AS crm_last,
       max(date) FILTER (feed = 'ga') AS ga_last,
       max(date) FILTER (feed = 'ads') AS ads_last,
       (crm_last - ga_last)::INT AS ga_days_behind, (crm_last - ads_last)::INT AS ads_days_behind
FROM (
    SELECT 'crm' AS feed, hostname, date FROM {{ paid_site_rows }} WHERE deal_id IS NOT NULL
    UNION ALL
    SELECT 'ga', hostname, date FROM analytics_history WHERE total_events > 0
    UNION ALL
    SELECT 'ads', hostname, date FROM {{ ads_by_site_day }} WHERE ads_deals > 0
)
WHERE hostname IS NOT NULL AND date < DATE '2024-03-14'
GROUP BY hostname
