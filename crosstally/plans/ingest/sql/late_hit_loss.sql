SELECT view_id, date, sum(total_events)::BIGINT AS total_events,
       sum(if(received_at >= date + INTERVAL 30 HOUR, total_events, 0))::BIGINT
           AS missed_by_daily_load,
       sum(if(received_at >= date + INTERVAL 78 HOUR, total_events, 0))::BIGINT
           AS missed_after_three_days
FROM {{ conversion_hits }}
GROUP BY ALL
