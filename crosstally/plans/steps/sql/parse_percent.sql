SELECT * REPLACE (
    rtrim(ga_vs_crm, '%')::DOUBLE AS ga_vs_crm, rtrim(ads_vs_crm, '%')::DOUBLE AS ads_vs_crm
)
FROM {{ reconcile_deals }}
