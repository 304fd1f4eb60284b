WITH billed AS (
    SELECT customer_id, campaign_id, date, coalesce(sum(ad_clicks), 0)::BIGINT AS ad_clicks,
           coalesce(sum(cost_micros), 0)::BIGINT AS cost_micros
    FROM {{ ad_rows }}
    WHERE customer_id || campaign_id IS NOT NULL AND date IN (SELECT date FROM {{ typed_hits }})
    GROUP BY ALL
), landed AS (
    SELECT adwords_customer_id AS customer_id, adwords_campaign_id AS campaign_id, date,
           count(DISTINCT nullif(regexp_extract(page_path, '[?&]gclid=([^&#]*)', 1), '')) AS clicks
    FROM {{ typed_hits }}
    WHERE event_category = 'page'
    GROUP BY ALL
)
SELECT billed.*, coalesce(clicks, 0) AS landed_clicks,
       landed_clicks / nullif(ad_clicks, 0) AS landing_rate
FROM billed LEFT JOIN landed USING (customer_id, campaign_id, date)
