SELECT customer_id AS external_customer_id, campaign_id, ad_group_id,
       if(customer_id || campaign_id || ad_group_id IS NULL, 'incomplete_key', 'no_site') AS reason,
       count(*) AS ad_rows, sum(credited) AS conversions,
       coalesce(sum(cost_micros), 0)::BIGINT AS cost_micros,
       min(date) AS first_date, max(date) AS last_date
FROM {{ ad_rows }} ANTI JOIN {{ ad_group_sites }} USING (customer_id, campaign_id, ad_group_id)
GROUP BY ALL
