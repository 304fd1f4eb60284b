WITH loaded AS (
    SELECT * FROM analytics_history WHERE date < DATE '2024-03-14'
    UNION ALL
    SELECT * EXCLUDE (view_id) FROM {{ analytics_rows_per_view }} WHERE date >= DATE '2024-03-14'
), crm AS (
    SELECT * FROM {{ crm_totals }} WHERE date BETWEEN DATE '2024-03-14' AND DATE '2024-03-31'
), sites AS (
    SELECT day, adwords_customer_id AS customer_id, adwords_campaign_id AS campaign_id,
           adwords_ad_group_id AS ad_group_id, hostname
    FROM loaded JOIN (SELECT DISTINCT date AS day FROM crm) ON date <= day
    WHERE hostname IS NOT NULL
    GROUP BY day, customer_id, campaign_id, ad_group_id, hostname
    QUALIFY row_number() OVER (
        PARTITION BY day, customer_id, campaign_id, ad_group_id
        ORDER BY coalesce(sum(total_events), 0) DESC, hostname
    ) = 1
), ads AS (
    SELECT coalesce(hostname, '(not set)') AS hostname, date, sum(credited) AS ads_deals
    FROM (SELECT *, date AS day FROM {{ ad_rows }})
    LEFT JOIN sites USING (day, customer_id, campaign_id, ad_group_id)
    GROUP BY ALL
), new_rows AS (
    WITH totals AS (
        FROM crm
        LEFT JOIN (WITH analytics_history AS (FROM loaded) FROM {{ analytics_totals }})
            USING (hostname, date)
        LEFT JOIN ads USING (hostname, date)
    )
    FROM {{ statistics_of_totals }}
)
SELECT *, NULL::DATE AS as_of FROM {{ reconcile_deals }} WHERE date < DATE '2024-03-14'
UNION ALL
SELECT *, date + 1 FROM new_rows
