-- The site of each ad group on each day with conversions.
SELECT customer_id, campaign_id, ad_group_id, date, hostname
FROM {{ tracked_rows }}
WHERE customer_id || campaign_id || ad_group_id || hostname IS NOT NULL AND date IS NOT NULL
GROUP BY customer_id, campaign_id, ad_group_id, date, hostname
QUALIFY row_number() OVER (
    PARTITION BY customer_id, campaign_id, ad_group_id, date
    ORDER BY coalesce(sum(total_events), 0) DESC, hostname
) = 1
