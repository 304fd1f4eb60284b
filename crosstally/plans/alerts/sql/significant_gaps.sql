WITH tests AS (
    SELECT hostname, date, crm_deals, ads_deals, ads_vs_crm, least(1, 2 * exp(
        CASE WHEN ads_deals > 0 THEN ads_deals - crm_deals - ads_deals * ln(ads_deals / crm_deals)
             ELSE -crm_deals END
    )) AS p_value
    FROM {{ reconcile_deals }}
    WHERE crm_deals > 0
), ranked AS (
    SELECT *, p_value <= 0.05 * cume_dist() OVER (PARTITION BY date ORDER BY p_value) AS passes
    FROM tests
)
SELECT * EXCLUDE (passes)
FROM ranked
QUALIFY p_value <= max(p_value) FILTER (passes) OVER (PARTITION BY date)
