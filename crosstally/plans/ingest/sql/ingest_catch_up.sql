SELECT date, count(*) AS row_count, coalesce(sum(total_events), 0)::BIGINT AS total_events,
       newly_loaded
FROM (
    SELECT date, total_events, false AS newly_loaded FROM analytics_history
    UNION ALL
    SELECT date, total_events, true
    FROM {{ analytics_rows_per_view }} ANTI JOIN analytics_history USING (date)
    WHERE date < DATE '2024-04-01'
)
GROUP BY ALL
