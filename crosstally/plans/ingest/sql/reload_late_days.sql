SELECT *
FROM analytics_history
WHERE date IS NULL OR date NOT BETWEEN DATE '2024-03-11' AND DATE '2024-03-13'
UNION ALL
SELECT * EXCLUDE (view_id)
FROM {{ analytics_rows_per_view }}
WHERE date BETWEEN DATE '2024-03-11' AND DATE '2024-03-13'
