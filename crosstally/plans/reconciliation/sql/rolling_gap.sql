WITH site_days AS {{ reconcile_all_sources }}
SELECT today.hostname, today.date,
       coalesce(sum(recent.crm_deals), 0)::BIGINT AS crm_7d,
       coalesce(sum(recent.ga_deals), 0)::BIGINT AS ga_7d,
       coalesce(sum(recent.ads_deals), 0) AS ads_7d,
       ga_7d / nullif(crm_7d, 0) AS ga_ratio, ads_7d / nullif(crm_7d, 0) AS ads_ratio
FROM site_days AS today
JOIN site_days AS recent
    ON recent.hostname = today.hostname AND recent.date BETWEEN today.date - 6 AND today.date
WHERE today.crm_deals IS NOT NULL
GROUP BY today.hostname, today.date
