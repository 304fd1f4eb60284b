SELECT customer_id, campaign_id, ad_group_id, customer_id || campaign_id || ad_group_id AS flat_key,
       count(*) OVER (PARTITION BY flat_key) AS triples,
       sum(credited) AS conversions, sum(tracked)::BIGINT AS analytics_rows
FROM (
    SELECT customer_id, campaign_id, ad_group_id, credited, 0 AS tracked FROM {{ ad_rows }}
    UNION ALL
    SELECT customer_id, campaign_id, ad_group_id, 0, 1 FROM {{ tracked_rows }}
)
WHERE customer_id || campaign_id || ad_group_id IS NOT NULL
GROUP BY customer_id, campaign_id, ad_group_id
QUALIFY triples > 1
