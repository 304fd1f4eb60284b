SELECT * EXCLUDE (deals_without_gclid) FROM {{ reconcile_deals }}
