SELECT hostname, date, coalesce(sum(total_events), 0)::BIGINT AS ga_deals
FROM analytics_history
WHERE hostname IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
