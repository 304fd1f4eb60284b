WITH canonical_crm AS {{ canonical_crm }}, canonical_analytics AS {{ canonical_analytics }},
totals AS (
    WITH crm_export AS (FROM canonical_crm), analytics_history AS (FROM canonical_analytics)
    SELECT hostname, date, coalesce(crm_deals, 0) AS crm_deals, coalesce(ga_deals, 0) AS ga_deals,
           coalesce(ads_deals, 0) AS ads_deals, seen_in
    FROM {{ reconcile_all_sources }}
), pairs AS (
    SELECT *, greatest(crm_deals, ga_deals, ads_deals) AS most,
           least(crm_deals, ga_deals, ads_deals) AS least,
           abs(crm_deals - ga_deals) * 10 <= greatest(abs(crm_deals), abs(ga_deals)) AS crm_ga,
           abs(crm_deals - ads_deals) * 10 <= greatest(abs(crm_deals), abs(ads_deals)) AS crm_ads,
           abs(ga_deals - ads_deals) * 10 <= greatest(abs(ga_deals), abs(ads_deals)) AS ga_ads
    FROM totals
    WHERE date <= (SELECT max(date) FROM analytics_history)
)
SELECT hostname, date, crm_deals, ga_deals, ads_deals,
       CASE WHEN hostname NOT IN (SELECT hostname FROM pairs WHERE seen_in LIKE 'crm%')
            THEN 'not_a_crm_site'
            WHEN crm_ga THEN 'ads' WHEN crm_ads THEN 'analytics' WHEN ga_ads THEN 'crm'
            ELSE 'unclear' END AS suspect,
       (most - least) / sqrt(abs(most) + abs(least)) AS strength
FROM pairs
WHERE crm_ga::INT + crm_ads::INT + ga_ads::INT <= 1
