SELECT *
FROM {{ agg_crm_deals }} LEFT JOIN {{ agg_deals_without_click_id }} USING (hostname, date)
