-- The ad figures with the common id names, and 0 in `credited` for a broken value.
SELECT * RENAME (external_customer_id AS customer_id),
       if(isfinite(conversions), conversions, 0) AS credited
FROM ad_stats
