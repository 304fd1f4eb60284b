SELECT view_id, hit_time AS silent_from,
       lead(hit_time) OVER (PARTITION BY view_id ORDER BY hit_time) AS silent_until
FROM (SELECT DISTINCT view_id, hit_time FROM web_hits WHERE view_id IS NOT NULL)
QUALIFY coalesce(silent_until, max(hit_time) OVER ()) > silent_from + INTERVAL 6 HOUR
