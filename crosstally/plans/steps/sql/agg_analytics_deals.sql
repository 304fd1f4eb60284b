SELECT * FROM {{ analytics_totals }}
