SELECT url, hostname, count(*) AS row_count
FROM {{ crm_with_hostname }}
WHERE url IS NOT NULL
GROUP BY ALL
