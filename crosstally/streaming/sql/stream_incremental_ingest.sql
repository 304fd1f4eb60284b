SELECT date, count(*) AS row_count, sum(total_events)::BIGINT AS total_events
FROM {{ usable_report_rows }}
GROUP BY ALL
