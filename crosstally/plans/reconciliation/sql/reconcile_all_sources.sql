SELECT hostname, date, crm_deals, ga_deals, ads_deals,
       concat_ws('+', if(crm_deals IS NULL, NULL, 'crm'), if(ga_deals IS NULL, NULL, 'ga'),
                 if(ads_deals IS NULL, NULL, 'ads')) AS seen_in
FROM {{ crm_totals }}
FULL JOIN {{ analytics_totals }} USING (hostname, date)
FULL JOIN {{ ads_by_site_day }} USING (hostname, date)
