WITH crm AS (
    SELECT hostname, date_trunc('hour', changed_at) AS hour_start, count(*) AS changes
    FROM {{ crm_with_hostname }}
    WHERE utm_source = 'adwords' AND deal_id IS NOT NULL
    GROUP BY ALL
), analytics AS (
    SELECT hostname, date_trunc('hour', hit_time) AS hour_start, sum(total_events)::BIGINT AS events
    FROM {{ conversion_hits }}
    GROUP BY ALL
)
SELECT hostname, hour_start, coalesce(changes, 0) AS crm_deals, coalesce(events, 0) AS ga_deals,
       crm_deals - ga_deals AS shortfall
FROM crm FULL JOIN analytics USING (hostname, hour_start)
WHERE hostname IS NOT NULL AND hour_start >= TIMESTAMP '2024-03-11'
