WITH crm AS (
    SELECT hostname, date, deal_id, count(deal_id) AS changes FROM {{ paid_site_rows }} GROUP BY ALL
), analytics AS (
    SELECT hostname, date, event_action AS deal_id, sum(total_events) AS events
    FROM analytics_history
    GROUP BY ALL
), numbers AS (
    SELECT hostname, date, coalesce(changes, 0) AS c, coalesce(events, 0) AS g,
           deal_id IS NULL OR deal_id IN (SELECT event_action FROM analytics_history) AS tracked,
           CASE WHEN deal_id IN (SELECT deal_id FROM crm_export WHERE utm_source = 'adwords')
                THEN 'paid'
                WHEN deal_id IN (SELECT deal_id FROM crm_export) THEN 'unpaid'
                ELSE 'unknown' END AS kind
    FROM crm FULL JOIN analytics USING (hostname, date, deal_id)
)
SELECT hostname, date, sum(least(c, g))::BIGINT AS matched_deals,
       sum(if(tracked, greatest(c - g, 0), 0))::BIGINT AS missing_tracked,
       sum(if(tracked, 0, greatest(c - g, 0)))::BIGINT AS missing_untracked,
       sum(if(kind = 'paid', greatest(g - c, 0), 0))::BIGINT AS extra_paid,
       sum(if(kind = 'unpaid', greatest(g - c, 0), 0))::BIGINT AS extra_unpaid,
       sum(if(kind = 'unknown', greatest(g - c, 0), 0))::BIGINT AS extra_unknown
FROM numbers SEMI JOIN crm USING (hostname, date)
GROUP BY ALL
