-- The readable paid conversions of registered views.
SELECT *
FROM {{ typed_hits }}
WHERE view_id IN (SELECT view_id FROM view_registry)
  AND event_category = 'Bitrix_conversions' AND source_medium = 'google / cpc'
  AND date IS NOT NULL AND total_events IS NOT NULL
