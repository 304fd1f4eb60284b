SELECT * FROM {{ agg_crm_deals }} ORDER BY crm_deals DESC, hostname, date
