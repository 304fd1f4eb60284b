SELECT deal_id, changed_at, bool_or(conversion_sent IS NOT DISTINCT FROM 'yes') AS marked_sent
FROM crm_export
WHERE utm_source = 'adwords' AND deal_id IS NOT NULL AND changed_at >= TIMESTAMP '2024-03-11'
  AND NOT EXISTS (
      SELECT 1
      FROM web_hits
      WHERE event_category = 'Bitrix_conversions' AND event_action = deal_id
        AND hit_time BETWEEN changed_at AND changed_at + INTERVAL 1 HOUR
  )
GROUP BY ALL
