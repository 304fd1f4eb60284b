WITH activity AS (
    SELECT DISTINCT view_id, client_id, hit_time, hit_id, source_medium
    FROM web_hits
    WHERE view_id IN (SELECT view_id FROM view_registry)
      AND client_id NOT IN ('', '0') AND event_category IS DISTINCT FROM 'Bitrix_conversions'
), paused AS (
    SELECT *, lag(hit_time) OVER (PARTITION BY view_id, client_id ORDER BY hit_time, hit_id) AS seen
    FROM activity
)
SELECT view_id, hit_time::DATE AS date, source_medium, count(*) AS sessions,
       count(DISTINCT client_id) AS visitors, count(*) FILTER (seen IS NULL) AS first_visits
FROM paused
WHERE seen IS NULL OR hit_time > seen + INTERVAL 30 MINUTE
GROUP BY ALL
