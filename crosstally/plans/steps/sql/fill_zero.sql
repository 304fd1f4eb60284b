SELECT hostname, date, crm_deals, ga_deals, ads_deals FROM {{ reconcile_deals }}
