SELECT hostname, date,
       CASE WHEN regexp_full_match(utm_source, ' *[aA][dD][wW][oO][rR][dD][sS] *') THEN 'spelling'
            WHEN click_id NOT IN ('', '0') THEN 'click_id' END AS evidence,
       count(*) AS row_count, count(DISTINCT deal_id) AS deals
FROM {{ crm_with_hostname }}
WHERE utm_source IS DISTINCT FROM 'adwords'
  AND hostname IS NOT NULL AND date IS NOT NULL AND evidence IS NOT NULL
GROUP BY ALL
