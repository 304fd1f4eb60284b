SELECT deal_id, current_stage, changed_at, min(usable_click) AS click_id
FROM (SELECT *, nullif(nullif(click_id, ''), '0') AS usable_click FROM crm_export)
WHERE utm_source = 'adwords'
  AND deal_id IS NOT NULL AND current_stage IS NOT NULL AND changed_at IS NOT NULL
GROUP BY ALL
HAVING count(*) FILTER (conversion_sent = 'yes') = 0 AND count(usable_click) > 0
