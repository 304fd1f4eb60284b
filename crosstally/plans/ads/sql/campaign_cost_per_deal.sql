WITH spend AS (
    SELECT customer_id, campaign_id, coalesce(sum(cost_micros), 0)::BIGINT AS cost_micros,
           sum(credited) AS conversions
    FROM {{ ad_rows }}
    WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-03-13'
      AND customer_id IS NOT NULL AND campaign_id IS NOT NULL
    GROUP BY ALL
), crm_deals AS (
    SELECT deal_id, bool_or(current_stage = 'won') AS won
    FROM crm_export
    WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-03-13'
    GROUP BY ALL
), owners AS (
    SELECT event_action AS deal_id, customer_id, campaign_id
    FROM {{ tracked_rows }}
    WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-03-13'
      AND customer_id <> '(not set)' AND campaign_id <> '(not set)'
    QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY date, customer_id, campaign_id) = 1
)
SELECT customer_id AS external_customer_id, campaign_id, cost_micros, conversions,
       count(deal_id) AS deals, count(*) FILTER (won) AS won_deals,
       cost_micros / 1e6 / nullif(won_deals, 0) AS cost_per_win
FROM spend
LEFT JOIN (SELECT * FROM owners JOIN crm_deals USING (deal_id)) USING (customer_id, campaign_id)
GROUP BY customer_id, campaign_id, cost_micros, conversions
