-- The CRM export with each URL cut down to its canonical host.
-- DuckDB's lower() drops the dot of a dotted capital I, which Unicode's full mapping keeps.
SELECT * EXCLUDE (hostname) REPLACE ('//' || regexp_replace(
    regexp_replace(lower(replace(hostname, chr(304), 'i' || chr(775))), '\.$', ''),
    '^(www|m)\.', ''
) AS url)
FROM {{ crm_with_hostname }}
