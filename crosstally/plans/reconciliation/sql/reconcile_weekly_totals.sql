SELECT ['site_week', 'site', 'week', 'all'][grouping(hostname, week_start) + 1] AS grain,
       hostname, week_start, count(*) AS site_days,
       count(*) FILTER (abs(rtrim(ads_vs_crm, '%')::DOUBLE) > 10) AS flagged_days,
       sum(crm_deals)::BIGINT AS crm_deals, sum(ga_deals)::BIGINT AS ga_deals,
       sum(ads_deals) AS ads_deals,
       coalesce(sum(deals_without_gclid), 0)::BIGINT AS deals_without_gclid,
       sum(ga_deals) / nullif(sum(crm_deals), 0) AS ga_ratio,
       sum(ads_deals) / nullif(sum(crm_deals), 0) AS ads_ratio
FROM (SELECT *, date_trunc('week', date)::DATE AS week_start FROM {{ reconcile_deals }})
GROUP BY CUBE (hostname, week_start)
HAVING count(*) > 0
