WITH changes AS (
    SELECT *, min(lead_date) OVER (PARTITION BY hostname, deal_id) AS lead_day
    FROM {{ paid_site_rows }}
    WHERE deal_id IS NOT NULL AND current_stage IS NOT NULL AND date >= lead_date
), reached AS (
    SELECT hostname, deal_id, date_trunc('week', lead_day)::DATE AS lead_week,
           current_stage AS stage, min(date - lead_day) AS waited
    FROM changes
    GROUP BY ALL
), cohorts AS (
    SELECT hostname, lead_week, count(DISTINCT deal_id) AS cohort_deals FROM reached GROUP BY ALL
)
SELECT hostname, lead_week, stage, count(*) AS deals, cohort_deals,
       median(waited)::DOUBLE AS median_days
FROM reached JOIN cohorts USING (hostname, lead_week)
GROUP BY ALL
