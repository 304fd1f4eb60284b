-- Statistics rows from a table named `totals`, which the including query defines.
SELECT hostname, date, crm_deals, ga_deals, ads_deals,
       printf('%.1f%%', round_even((100 - ga_deals / nullif(crm_deals, 0) * 100) * 10, 0) / 10)
           AS ga_vs_crm,
       printf('%.1f%%', round_even((100 - ads_deals / nullif(crm_deals, 0) * 100) * 10, 0) / 10)
           AS ads_vs_crm,
       deals_without_gclid
FROM (
    SELECT * REPLACE (coalesce(ga_deals, 0) AS ga_deals, coalesce(ads_deals, 0) AS ads_deals)
    FROM totals
)
