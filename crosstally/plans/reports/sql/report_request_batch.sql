WITH requests AS (
    SELECT request_id, view_id, start_date, end_date,
           coalesce(dimension_names, []) AS dims,
           coalesce(metric_names, []) AS metrics,
           coalesce(filters, []) AS conditions,
           ['date', 'hostname', 'source_medium', 'event_category', 'device_category',
            'adwords_campaign_id'] AS known
    FROM report_requests
), valid_requests AS (
    SELECT *
    FROM requests
    WHERE len(metrics) > 0
      AND len(list_filter(metrics, lambda m: m IN ('total_events', 'event_value'))) = len(metrics)
      AND len(list_filter(dims, lambda d: list_contains(known, d))) = len(dims)
      AND len(list_filter(conditions, lambda c: list_contains(known, c.field))) = len(conditions)
), pairs AS (
    SELECT *, [date::VARCHAR, hostname, source_medium, event_category, device_category,
               adwords_campaign_id] AS found
    FROM valid_requests JOIN {{ typed_hits }} USING (view_id)
    WHERE date BETWEEN start_date AND end_date
)
SELECT request_id,
       CASE WHEN 'date' IN dims THEN date END AS date,
       CASE WHEN 'hostname' IN dims THEN hostname END AS hostname,
       CASE WHEN 'source_medium' IN dims THEN source_medium END AS source_medium,
       CASE WHEN 'event_category' IN dims THEN event_category END AS event_category,
       CASE WHEN 'device_category' IN dims THEN device_category END AS device_category,
       CASE WHEN 'adwords_campaign_id' IN dims THEN adwords_campaign_id END AS adwords_campaign_id,
       sum(coalesce(total_events, 0)) FILTER ('total_events' IN metrics)::BIGINT AS total_events,
       sum(coalesce(event_value, 0)) FILTER ('event_value' IN metrics)::BIGINT AS event_value
FROM pairs
WHERE len(list_filter(conditions, lambda c: found[list_position(known, c.field)] = c.expected))
    = len(conditions)
GROUP BY ALL
