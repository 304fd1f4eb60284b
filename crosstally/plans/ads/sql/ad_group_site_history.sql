WITH days AS {{ daily_ad_group_sites }}, ended AS (
    SELECT *, (
        SELECT min(later.date)
        FROM days AS later
        WHERE later.customer_id = days.customer_id AND later.campaign_id = days.campaign_id
          AND later.ad_group_id = days.ad_group_id
          AND later.date > days.date AND later.hostname <> days.hostname
    ) AS valid_until
    FROM days
)
SELECT customer_id, campaign_id, ad_group_id, hostname, min(date) AS valid_from, valid_until,
       count(*) AS days_seen
FROM ended
GROUP BY ALL
