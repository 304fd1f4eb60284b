SELECT * EXCLUDE (view_id, report_date)
FROM {{ usable_report_rows }}
ANTI JOIN (SELECT * FROM {{ parsed_report_files }} WHERE NOT usable) USING (view_id, report_date)
