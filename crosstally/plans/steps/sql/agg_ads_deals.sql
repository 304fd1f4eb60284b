SELECT hostname, date, ads_deals FROM {{ ads_by_site_day }}
