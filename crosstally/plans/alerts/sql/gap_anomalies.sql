WITH ratios AS (
    SELECT hostname, date, ads_deals / crm_deals AS ratio
    FROM {{ reconcile_deals }}
    WHERE crm_deals > 0
), centred AS (
    SELECT *, median(ratio) OVER (PARTITION BY hostname) AS site_median FROM ratios
), spread AS (
    SELECT *, median(abs(ratio - site_median)) OVER (PARTITION BY hostname) AS site_mad FROM centred
)
SELECT *, CASE WHEN site_mad >= 1e-9 THEN 0.6745 * (ratio - site_median) / site_mad END AS score,
       coalesce(abs(score) > 3.5, false) AS anomalous
FROM spread
