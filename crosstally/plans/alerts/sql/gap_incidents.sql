WITH marked AS (
    SELECT *,
           date - 1 IS DISTINCT FROM lag(date) OVER (PARTITION BY hostname ORDER BY date) AS opens
    FROM {{ discrepancy_digest }}
), dated AS (
    SELECT *, max(date) FILTER (opens) OVER (PARTITION BY hostname ORDER BY date) AS first_date
    FROM marked
)
SELECT hostname, first_date, max(date) AS last_date, count(*) AS day_count,
       sum(crm_deals)::BIGINT AS crm_deals, sum(ads_deals) AS ads_deals,
       max(abs(rtrim(ads_vs_crm, '%')::DOUBLE)) AS worst_gap
FROM dated
GROUP BY ALL
