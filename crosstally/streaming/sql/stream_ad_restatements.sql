SELECT * FROM {{ merge_ad_restatements }}
