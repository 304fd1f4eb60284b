WITH first_reports AS (
    SELECT date, customer_id, campaign_id, ad_group_id, creative_id,
           sum(credited) AS first_credited, sum(cost_micros) AS first_cost
    FROM {{ ad_rows }}
    GROUP BY ALL
), daily AS (
    SELECT date, external_customer_id AS customer_id, campaign_id, ad_group_id, creative_id,
           (restated_at::DATE - date)::INT AS age_days,
           if(isfinite(conversions), conversions, 0) AS credited, coalesce(cost_micros, 0) AS cost
    FROM ad_restatements
    QUALIFY row_number() OVER (
        PARTITION BY date, customer_id, campaign_id, ad_group_id, creative_id, age_days
        ORDER BY restated_at DESC, restatement_id DESC
    ) = 1
), changes AS (
    SELECT customer_id, age_days,
           credited - coalesce(lag(credited) OVER ad_day, first_credited, 0) AS conversions_change,
           cost - coalesce(lag(cost) OVER ad_day, first_cost, 0) AS cost_change
    FROM daily
    LEFT JOIN first_reports USING (date, customer_id, campaign_id, ad_group_id, creative_id)
    WINDOW ad_day AS (
        PARTITION BY date, customer_id, campaign_id, ad_group_id, creative_id ORDER BY age_days
    )
)
SELECT customer_id, age_days, count(*) AS corrections,
       sum(conversions_change) AS conversions_change,
       sum(cost_change)::BIGINT AS cost_micros_change,
       sum(sum(abs(conversions_change))) OVER (PARTITION BY customer_id ORDER BY age_days)
           / nullif(sum(sum(abs(conversions_change))) OVER (PARTITION BY customer_id), 0)
           AS settled_share
FROM changes
GROUP BY customer_id, age_days
