SELECT *
FROM web_hits
WHERE event_category = 'Bitrix_conversions' AND source_medium = 'google / cpc'
