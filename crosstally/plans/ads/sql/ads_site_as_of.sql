SELECT coalesce(hostname, '(not set)') AS hostname, ads.date, count(*) AS ad_rows,
       sum(credited) AS ads_deals
FROM {{ ad_rows }} AS ads
ASOF LEFT JOIN {{ daily_ad_group_sites }} USING (customer_id, campaign_id, ad_group_id, date)
WHERE ads.date IS NOT NULL
GROUP BY ALL
