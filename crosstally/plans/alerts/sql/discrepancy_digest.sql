SELECT * FROM {{ reconcile_deals }} WHERE abs(rtrim(ads_vs_crm, '%')::DOUBLE) > 10
