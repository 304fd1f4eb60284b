-- The true figures that approx_visitor_overlap estimates.
WITH crm AS (
    SELECT DISTINCT hostname, google_client_id AS client_id, true AS in_crm
    FROM {{ crm_with_hostname }}
    WHERE lead_date >= DATE '2024-03-11'
), web AS (
    SELECT DISTINCT hostname, client_id, true AS on_web FROM web_hits WHERE event_category = 'page'
)
SELECT hostname, count(in_crm) AS crm_visitors, count(on_web) AS web_visitors,
       count(*) FILTER (in_crm AND on_web) AS shared_visitors
FROM crm FULL JOIN web USING (hostname, client_id)
WHERE hostname IS NOT NULL AND client_id NOT IN ('', '0')
GROUP BY ALL
