SELECT * FROM {{ discrepancy_digest }}
