WITH expected AS (
    SELECT view_id, unnest((SELECT list(DISTINCT report_date) FROM report_files)) AS report_date
    FROM (SELECT DISTINCT view_id FROM view_registry WHERE view_id IS NOT NULL)
)
SELECT view_id, report_date,
       CASE WHEN count(file_id) = 0 THEN 'not_fetched'
            WHEN bool_or(http_status IS DISTINCT FROM 200) THEN 'fetch_failed'
            WHEN NOT bool_and(usable) THEN 'unreadable'
            WHEN sum(len(report_rows)) = 0 THEN 'empty' END AS reason,
       count(file_id) AS files,
       count(*) FILTER (NOT usable) AS bad_files
FROM expected LEFT JOIN {{ parsed_report_files }} USING (view_id, report_date)
GROUP BY view_id, report_date
HAVING reason IS NOT NULL
