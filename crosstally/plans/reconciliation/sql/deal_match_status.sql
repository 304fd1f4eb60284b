WITH crm AS (
    SELECT deal_id, count(*) AS changes
    FROM crm_export
    WHERE utm_source = 'adwords' AND deal_id IS NOT NULL
      AND date >= (SELECT min(date) FROM analytics_history)
      AND date <= (SELECT max(date) FROM analytics_history)
    GROUP BY ALL
), analytics AS (
    SELECT event_action AS deal_id, coalesce(sum(total_events), 0)::BIGINT AS events
    FROM analytics_history
    WHERE date IS NOT NULL AND event_action <> '(not set)'
    GROUP BY ALL
)
SELECT deal_id, coalesce(changes, 0) AS crm_rows, coalesce(events, 0) AS ga_events,
       CASE WHEN events IS NULL THEN 'crm_only' WHEN changes IS NULL THEN 'analytics_only'
            WHEN events = changes THEN 'equal' WHEN events < changes THEN 'under'
            ELSE 'over' END AS status
FROM crm FULL JOIN analytics USING (deal_id)
