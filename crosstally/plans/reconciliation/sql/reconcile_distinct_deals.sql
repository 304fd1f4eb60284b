WITH crm AS (
    SELECT hostname, date, list_distinct(list(deal_id)) AS deals
    FROM {{ paid_site_rows }}
    GROUP BY ALL
), analytics AS (
    SELECT hostname, date, list_distinct(list(event_action)) AS numbers
    FROM analytics_history
    WHERE event_action <> '(not set)'
    GROUP BY ALL
)
SELECT hostname, date, len(deals) AS crm_deals, coalesce(len(numbers), 0) AS ga_deals,
       len(list_intersect(deals, coalesce(numbers, []))) AS shared_deals,
       shared_deals / nullif(crm_deals, 0) AS coverage
FROM crm LEFT JOIN analytics USING (hostname, date)
