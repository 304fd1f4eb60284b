WITH openings AS (
    SELECT DISTINCT deal_id, utm_source, google_client_id, changed_at
    FROM crm_export
    WHERE current_stage = 'new' AND deal_id IS NOT NULL
      AND changed_at >= (SELECT min(hit_time) FROM web_hits)
), touched AS (
    SELECT *, (
        SELECT source_medium
        FROM web_hits
        WHERE event_category = 'page' AND source_medium <> '(direct) / (none)'
          AND client_id = google_client_id AND client_id NOT IN ('', '0') AND hit_time <= changed_at
        ORDER BY hit_time DESC, hit_id DESC
        LIMIT 1
    ) AS channel
    FROM openings
)
SELECT utm_source, channel, count(*) AS openings FROM touched GROUP BY ALL
