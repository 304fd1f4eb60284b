SELECT * REPLACE (coalesce(hostname, '(not set)') AS hostname) FROM {{ join_ads_hostname }}
