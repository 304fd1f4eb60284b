WITH totals AS (
    SELECT *
    FROM {{ crm_totals }}
    LEFT JOIN {{ analytics_totals }} USING (hostname, date)
    LEFT JOIN {{ ads_by_site_day }} USING (hostname, date)
)
SELECT * FROM {{ statistics_of_totals }}
