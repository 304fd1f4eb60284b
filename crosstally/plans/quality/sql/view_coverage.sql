WITH all_views AS (
    SELECT view_id FROM view_registry UNION SELECT view_id FROM web_hits
), reported AS (
    SELECT DISTINCT view_id, event_action
    FROM web_hits
    WHERE event_category = 'Bitrix_conversions' AND event_action <> '(not set)'
), shared AS (
    SELECT DISTINCT own.*
    FROM reported AS own JOIN reported AS other USING (event_action)
    WHERE other.view_id <> own.view_id AND other.view_id IN (SELECT view_id FROM view_registry)
), counted AS (
    SELECT view_id,
           (SELECT count(*) FROM view_registry WHERE view_id = v.view_id) AS listings,
           (SELECT count(DISTINCT hit_id) FROM web_hits WHERE view_id = v.view_id) AS hits,
           (SELECT count(*) FROM reported WHERE view_id = v.view_id) AS deals,
           (SELECT count(*) FROM shared WHERE view_id = v.view_id) AS shared_deals
    FROM all_views AS v
    WHERE view_id IS NOT NULL
)
SELECT *, CASE WHEN listings = 0 THEN 'unregistered' WHEN hits = 0 THEN 'idle'
               ELSE 'active' END AS status
FROM counted
