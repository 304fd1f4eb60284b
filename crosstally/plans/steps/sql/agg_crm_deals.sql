SELECT hostname, date, count(deal_id) AS crm_deals FROM {{ paid_site_rows }} GROUP BY ALL
