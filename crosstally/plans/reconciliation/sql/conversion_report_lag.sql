SELECT hostname, (date - last_change)::INT AS lag_days, count(*) AS analytics_rows,
       coalesce(sum(total_events), 0)::BIGINT AS total_events
FROM (
    SELECT *, (
        SELECT max(crm.date)
        FROM crm_export AS crm
        WHERE crm.deal_id = analytics.event_action AND crm.date <= analytics.date
    ) AS last_change
    FROM analytics_history AS analytics
)
WHERE hostname IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
