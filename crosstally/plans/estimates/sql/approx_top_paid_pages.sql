SELECT hostname, regexp_extract(page_path, '^[^?#]*') AS bare_path, count(*) AS approx_hits
FROM web_hits
WHERE source_medium = 'google / cpc' AND event_category = 'page'
  AND hostname IS NOT NULL AND page_path IS NOT NULL
GROUP BY hostname, bare_path
QUALIFY approx_hits * 1000 >= sum(count(*)) OVER ()
