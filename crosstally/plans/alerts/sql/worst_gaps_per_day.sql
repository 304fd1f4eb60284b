SELECT date,
       (row_number() OVER (PARTITION BY date ORDER BY deals_at_stake DESC, hostname))::INT AS place,
       hostname, crm_deals, ads_deals, ads_vs_crm, deals_at_stake
FROM (
    SELECT *, round(abs(crm_deals - ads_deals), 6) AS deals_at_stake FROM {{ discrepancy_digest }}
)
QUALIFY place <= 10
