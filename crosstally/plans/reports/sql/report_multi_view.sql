SELECT date, hostname, source_medium, event_category,
       coalesce(sum(total_events), 0)::BIGINT AS total_events,
       coalesce(sum(event_value), 0)::BIGINT AS event_value
FROM {{ typed_hits }}
WHERE view_id IN (SELECT view_id FROM view_registry)
  AND date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
GROUP BY view_id, date, hostname, source_medium, event_category
