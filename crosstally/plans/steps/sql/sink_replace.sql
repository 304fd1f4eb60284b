SELECT * FROM {{ reconcile_deals }}
