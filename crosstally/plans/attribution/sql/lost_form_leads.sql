WITH leads AS (SELECT * FROM crm_export WHERE google_client_id NOT IN ('', '0'))
SELECT DISTINCT hit_id, hostname, client_id, source_medium, hit_time,
       CASE WHEN coalesce(client_id, '') IN ('', '0') THEN 'no_client_id'
            WHEN EXISTS (FROM leads WHERE google_client_id = client_id AND lead_date = hit_time::DATE)
            THEN 'opening_missing'
            ELSE 'no_deal' END AS reason
FROM web_hits
WHERE event_category = 'form' AND event_action = 'submit' AND NOT EXISTS (
    FROM leads
    WHERE google_client_id = client_id AND current_stage = 'new'
      AND changed_at BETWEEN hit_time - INTERVAL 1 HOUR AND hit_time + INTERVAL 1 HOUR
)
