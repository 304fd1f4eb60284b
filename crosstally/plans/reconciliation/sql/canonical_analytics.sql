-- The analytics rows with canonical hosts.
SELECT * REPLACE (nullif(regexp_replace(
    regexp_replace(lower(replace(hostname, chr(304), 'i' || chr(775))), '\.$', ''),
    '^(www|m)\.', ''
), '') AS hostname)
FROM analytics_history
