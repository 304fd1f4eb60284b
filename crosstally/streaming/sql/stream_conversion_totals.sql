SELECT hostname, date, count(*) AS hits, sum(total_events)::BIGINT AS ga_deals
FROM (SELECT DISTINCT * FROM {{ conversion_hits }})
WHERE hostname IS NOT NULL
GROUP BY ALL
