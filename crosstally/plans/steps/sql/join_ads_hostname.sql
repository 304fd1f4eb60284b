SELECT ads.* EXCLUDE (credited), hostname
FROM {{ ad_rows }} AS ads
LEFT JOIN {{ ad_group_sites }} USING (customer_id, campaign_id, ad_group_id)
