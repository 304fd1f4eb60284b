WITH repaired AS (
    SELECT * EXCLUDE (copies, loads), unnest(range(copies // coalesce(loads, 1))) AS copy
    FROM (SELECT *, count(*) AS copies FROM analytics_history GROUP BY ALL)
    LEFT JOIN (SELECT date, loads FROM {{ double_loaded_days }}) USING (date)
), rebuilt AS (
    FROM (SELECT * EXCLUDE (copy) FROM repaired UNION ALL FROM {{ stream_report_files }})
    WHERE date IS NULL OR date NOT BETWEEN DATE '2024-03-11' AND DATE '2024-03-31'
    UNION ALL
    SELECT * EXCLUDE (view_id) FROM {{ analytics_rows_per_view }}
    WHERE date BETWEEN DATE '2024-03-11' AND DATE '2024-03-31'
)
SELECT * EXCLUDE (seen_in)
FROM (WITH analytics_history AS (FROM rebuilt) FROM {{ reconcile_all_sources }})
LEFT JOIN (SELECT * RENAME (ga_deals AS ga_before) FROM {{ analytics_totals }})
    USING (hostname, date)
