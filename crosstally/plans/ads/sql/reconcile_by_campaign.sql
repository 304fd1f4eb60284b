WITH ads AS (
    SELECT customer_id, campaign_id, date, sum(credited) AS credited FROM {{ ad_rows }} GROUP BY ALL
), analytics AS (
    SELECT customer_id, campaign_id, date, sum(total_events) AS events
    FROM {{ tracked_rows }}
    GROUP BY ALL
)
SELECT customer_id, campaign_id, date,
       coalesce(credited, 0) AS ads_deals, coalesce(events, 0)::BIGINT AS ga_deals,
       ga_deals / nullif(ads_deals, 0) AS ga_ratio
FROM ads FULL JOIN analytics USING (customer_id, campaign_id, date)
WHERE customer_id IS NOT NULL AND campaign_id IS NOT NULL
  AND date <= (SELECT max(date) FROM analytics_history)
