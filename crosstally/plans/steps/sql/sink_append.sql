SELECT * FROM analytics_history UNION ALL SELECT * FROM {{ load_report_files }}
