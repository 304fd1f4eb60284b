SELECT * FROM {{ join_crm_analytics }} LEFT JOIN {{ agg_ads_deals }} USING (hostname, date)
