WITH landings AS (
    SELECT *, nullif(regexp_extract(page_path, '[?&]gclid=([^&#]*)', 1), '') AS gclid FROM web_hits
), found AS (
    SELECT *, nullif(regexp_extract(url, '[?&]gclid=([^&#]*)', 1), '') AS in_url, (
        SELECT gclid
        FROM landings
        WHERE gclid IS NOT NULL AND client_id = google_client_id AND client_id NOT IN ('', '0')
          AND hit_time <= changed_at
        ORDER BY hit_time DESC, hit_id DESC
        LIMIT 1
    ) AS in_hits
    FROM crm_export
    WHERE utm_source = 'adwords' AND click_id IS NULL
)
SELECT deal_id, date, coalesce(in_url, in_hits) AS recovered_click_id,
       CASE WHEN in_url IS NOT NULL THEN 'url' WHEN in_hits IS NOT NULL THEN 'hits'
            ELSE 'none' END AS found_in
FROM found
