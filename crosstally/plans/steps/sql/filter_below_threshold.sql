SELECT * FROM {{ ratio_percent }} WHERE diff < 70
