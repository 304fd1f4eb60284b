SELECT *
FROM web_hits
WHERE hit_id IN (
    SELECT hit_id FROM {{ typed_hits }} WHERE date BETWEEN DATE '2024-03-12' AND DATE '2024-03-14'
)
