SELECT * FROM {{ agg_crm_deals }} LEFT JOIN {{ analytics_totals }} USING (hostname, date)
