SELECT * FROM {{ tracked_rows }}
