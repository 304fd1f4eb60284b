SELECT view_id, report_date,
       CASE WHEN http_status IS NULL THEN 'no response'
            WHEN http_status <> 200
            THEN concat_ws(' ', 'HTTP', http_status, report ->> '$.error.message')
            ELSE 'the body is not a complete report' END AS error
FROM {{ parsed_report_files }}
WHERE NOT usable
QUALIFY file_id = min(file_id) OVER (PARTITION BY view_id, report_date)
