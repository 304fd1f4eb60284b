-- Each report file with its column names, its rows as JSON, and whether it is usable.
WITH valid_json AS (
    SELECT *, CASE WHEN json_valid(body) THEN body ELSE '{}' END AS report FROM report_files
), parts AS (
    SELECT *, json_extract_string(report, '$.columns[*]') AS field_names,
           json_extract(report, '$.rows[*]') AS report_rows
    FROM valid_json
)
SELECT *, coalesce(
    http_status = 200
    AND json_type(report, '$.columns') = 'ARRAY'
    AND list_has_all(['VARCHAR'], json_type(report, '$.columns[*]'))
    AND json_type(report, '$.rows') = 'ARRAY'
    AND len(list_filter(report_rows, lambda r: json_type(r) = 'ARRAY')) = len(report_rows),
    false
) AS usable
FROM parts
