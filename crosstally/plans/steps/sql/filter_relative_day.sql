SELECT * FROM ad_stats WHERE date = DATE '2024-03-15' - 1
