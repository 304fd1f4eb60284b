SELECT raw.date AS text, count(*) AS count, typed.date
FROM web_hits AS raw JOIN (SELECT DISTINCT * FROM {{ typed_hits }}) AS typed USING (hit_id)
GROUP BY ALL
