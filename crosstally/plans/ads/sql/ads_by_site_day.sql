SELECT coalesce(hostname, '(not set)') AS hostname, date, count(*) AS ad_rows,
       sum(credited) AS ads_deals, coalesce(sum(cost_micros), 0)::BIGINT AS cost_micros
FROM {{ ad_rows }} LEFT JOIN {{ ad_group_sites }} USING (customer_id, campaign_id, ad_group_id)
WHERE date IS NOT NULL
GROUP BY ALL
