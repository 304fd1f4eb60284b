SELECT date, source_medium, device_category,
       coalesce(sum(total_events), 0)::BIGINT AS total_events,
       coalesce(sum(event_value), 0)::BIGINT AS event_value
FROM {{ typed_hits }}
WHERE view_id = '100000000' AND event_category = 'engagement'
  AND date BETWEEN DATE '2024-03-11' AND DATE '2024-03-24'
GROUP BY ALL
