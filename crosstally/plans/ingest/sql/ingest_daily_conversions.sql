SELECT * EXCLUDE (view_id) FROM {{ analytics_rows_per_view }} WHERE date = DATE '2024-03-14'
