SELECT hostname, date, count(*) AS deals_without_gclid
FROM {{ paid_site_rows }}
WHERE click_id IS NULL
GROUP BY ALL
