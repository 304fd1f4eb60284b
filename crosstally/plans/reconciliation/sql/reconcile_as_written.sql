WITH legacy AS (
    SELECT coalesce(hostname, '(not set)') AS hostname, ads.date, sum(credited) AS ads_deals
    FROM {{ ad_rows }} AS ads
    LEFT JOIN analytics_history
        ON customer_id || campaign_id || ad_group_id
        IS NOT DISTINCT FROM adwords_customer_id || adwords_campaign_id || adwords_ad_group_id
    WHERE ads.date = DATE '2024-03-14'
    GROUP BY ALL
), totals AS (
    SELECT *
    FROM {{ crm_totals }}
    LEFT JOIN {{ analytics_totals }} USING (hostname, date)
    LEFT JOIN legacy USING (hostname, date)
)
SELECT * REPLACE (
    coalesce(ga_vs_crm, ['inf%', 'nan%', '-inf%'][sign(ga_deals) + 2]) AS ga_vs_crm,
    coalesce(ads_vs_crm, ['inf%', 'nan%', '-inf%'][sign(ads_deals) + 2]) AS ads_vs_crm
)
FROM {{ statistics_of_totals }}
