SELECT * EXCLUDE (deals_without_gclid) FROM {{ parse_percent }}
