SELECT raw.total_events AS text, count(*) AS count, typed.total_events
FROM web_hits AS raw JOIN (SELECT DISTINCT * FROM {{ typed_hits }}) AS typed USING (hit_id)
GROUP BY ALL
