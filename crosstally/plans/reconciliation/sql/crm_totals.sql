SELECT hostname, date, count(deal_id) AS crm_deals,
       nullif(count(*) FILTER (click_id IS NULL), 0) AS deals_without_gclid
FROM {{ paid_site_rows }}
GROUP BY ALL
