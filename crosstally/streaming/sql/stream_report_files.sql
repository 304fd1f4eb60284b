SELECT * EXCLUDE (view_id, report_date) FROM {{ usable_report_rows }}
