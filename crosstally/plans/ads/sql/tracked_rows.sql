-- The analytics rows with the common id names.
SELECT * RENAME (
    adwords_customer_id AS customer_id, adwords_campaign_id AS campaign_id,
    adwords_ad_group_id AS ad_group_id, adwords_creative_id AS creative_id
)
FROM analytics_history
