SELECT * EXCLUDE (view_id, report_date) FROM {{ usable_report_rows }}
UNION ALL BY NAME
SELECT * FROM {{ analytics_rows_per_view }}
