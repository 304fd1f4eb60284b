SELECT hostname, deal_id, count(*) OVER (PARTITION BY hostname) AS site_deals,
       site_deals / least(site_deals, 20) AS weight
FROM (
    SELECT DISTINCT hostname, deal_id
    FROM {{ crm_with_hostname }}
    WHERE utm_source = 'adwords' AND hostname IS NOT NULL AND deal_id IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY hostname ORDER BY sha256('2024-03-15:' || deal_id)) <= 20
