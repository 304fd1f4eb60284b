SELECT *, (sum(host_events) OVER ad_group)::BIGINT AS all_events, count(*) OVER ad_group AS hosts
FROM (
    SELECT customer_id, campaign_id, ad_group_id, hostname,
           coalesce(sum(total_events), 0)::BIGINT AS host_events
    FROM {{ tracked_rows }}
    WHERE customer_id || campaign_id || ad_group_id || hostname IS NOT NULL
    GROUP BY ALL
)
WINDOW ad_group AS (PARTITION BY customer_id, campaign_id, ad_group_id)
QUALIFY row_number() OVER (ad_group ORDER BY host_events DESC, hostname) = 1
