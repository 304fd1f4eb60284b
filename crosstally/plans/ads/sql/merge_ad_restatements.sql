SELECT *, NULL::BIGINT AS restatement_id
FROM ad_stats
ANTI JOIN ad_restatements USING (date, external_customer_id, campaign_id, ad_group_id, creative_id)
UNION ALL BY NAME
SELECT * EXCLUDE (restated_at)
FROM ad_restatements
QUALIFY row_number() OVER (
    PARTITION BY date, external_customer_id, campaign_id, ad_group_id, creative_id
    ORDER BY restated_at DESC, restatement_id DESC
) = 1
