WITH judged AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY hit_id) > 1 THEN 'repeat'
                   WHEN view_id IS NULL THEN 'no_view'
                   WHEN (view_id IN (SELECT view_id FROM view_registry)) IS NOT TRUE
                   THEN 'unregistered'
                   WHEN date IS NULL THEN 'bad_date'
                   WHEN total_events IS NULL THEN 'bad_count'
                   ELSE 'ok' END AS verdict
    FROM {{ typed_hits }}
)
SELECT view_id, verdict, count(*) AS row_count,
       sum(total_events) FILTER (verdict = 'ok')::BIGINT AS total_events
FROM judged
GROUP BY ALL
