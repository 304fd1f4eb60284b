SELECT * EXCLUDE (credited), customer_id || campaign_id || ad_group_id AS flat_key
FROM {{ ad_rows }}
